SELECT order_id, order_date, parse_ts(order_date) AS order_time FROM shop_orders
