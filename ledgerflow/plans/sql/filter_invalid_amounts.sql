SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at FROM shop_orders
WHERE total_amount > 0 AND NOT isnan(total_amount)
