WITH {star}
SELECT customer_id, min(order_ts) AS first_order_time, max(order_ts) AS last_order_time, count(*) AS order_count,
       count(DISTINCT CAST(order_ts AS DATE)) AS order_days
FROM fct_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id
