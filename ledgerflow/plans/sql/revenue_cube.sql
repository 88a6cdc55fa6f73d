WITH {star}
SELECT currency, status, fx_rate_source, CAST(grouping(currency, status, fx_rate_source) AS INT) AS grouping_id,
       count(*) AS order_count, CAST(sum(CAST(usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS usd_total
FROM fct_orders GROUP BY CUBE (currency, status, fx_rate_source)
