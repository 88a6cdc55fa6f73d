WITH {star}
SELECT currency, count(*) AS order_count, CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS native_total,
       CAST(sum(CAST(usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS usd_total
FROM fct_orders GROUP BY currency
