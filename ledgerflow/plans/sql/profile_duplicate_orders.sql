SELECT order_id, count(*) AS record_count FROM shop_orders GROUP BY order_id HAVING count(*) > 1
