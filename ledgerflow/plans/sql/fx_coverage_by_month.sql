WITH {star}
SELECT strftime(order_ts, '%Y-%m') AS order_month, currency, count(*) AS orders,
       count(*) FILTER (WHERE fx_rate_source = 'exact') AS exact_orders,
       count(*) FILTER (WHERE fx_rate_source = 'exact') / count(*) AS coverage
FROM fct_orders WHERE order_ts IS NOT NULL AND currency IS NOT NULL AND currency <> 'USD' GROUP BY 1, 2
