WITH {star}
SELECT fx_rate_source, count(*) AS order_count FROM fct_orders GROUP BY fx_rate_source
