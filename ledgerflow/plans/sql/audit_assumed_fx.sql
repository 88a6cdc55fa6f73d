WITH {star}
SELECT order_id, order_date, currency, total_amount, usd_amount FROM fct_orders
WHERE fx_rate_source = 'assumed_usd' AND currency IS NOT NULL
