SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at FROM shop_orders
