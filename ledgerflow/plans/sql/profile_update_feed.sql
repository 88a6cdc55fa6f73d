SELECT CAST(u.loaded_at AS DATE) AS load_day, count(*) AS change_rows,
       count(*) - count(DISTINCT u.change_seq) AS replayed_rows,
       count(DISTINCT u.order_id) AS orders_changed,
       count(DISTINCT u.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = u.order_id))
           AS new_orders
FROM order_updates AS u GROUP BY 1
