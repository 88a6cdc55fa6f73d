WITH {star},
rows AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, currency, usd_amount
         FROM fct_orders WHERE status = 'COMPLETED' AND order_ts IS NOT NULL)
SELECT CASE grouping(order_month, currency) WHEN 0 THEN 'month_currency' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       order_month, currency, count(*) AS order_count,
       CAST(sum(CAST(usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS revenue_usd
FROM rows GROUP BY ROLLUP (order_month, currency)
