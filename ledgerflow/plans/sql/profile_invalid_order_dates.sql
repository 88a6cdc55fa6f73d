SELECT order_id, order_date FROM shop_orders WHERE NOT strict_iso(order_date)
