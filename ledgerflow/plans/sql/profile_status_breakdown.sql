SELECT status, count(*) AS order_count,
       CAST(sum(CAST(total_amount <= 0 AND NOT isnan(total_amount) AS INT)) AS BIGINT) AS non_positive_amounts
FROM shop_orders GROUP BY status
