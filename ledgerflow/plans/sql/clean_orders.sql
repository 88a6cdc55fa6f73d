WITH {star}
SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at,
       exchange_rate, usd_amount, fx_rate_source
FROM fct_orders
