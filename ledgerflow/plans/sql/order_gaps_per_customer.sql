WITH {star},
seq AS (
    SELECT order_id, customer_id, order_ts,
           lag(order_id) OVER w AS prev_order_id, lag(order_ts) OVER w AS prev_ts
    FROM fct_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
)
SELECT order_id, customer_id, prev_order_id,
       CAST(CAST(order_ts AS DATE) - CAST(prev_ts AS DATE) AS INT) AS days_since_prev
FROM seq
