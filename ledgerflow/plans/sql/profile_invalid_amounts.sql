SELECT order_id, customer_id, total_amount, currency, status FROM shop_orders
WHERE total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0
