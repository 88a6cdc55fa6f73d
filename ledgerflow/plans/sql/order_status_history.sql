WITH firsts AS (
    SELECT order_id, status, loaded_at, CAST(NULL AS BIGINT) AS change_seq,
           row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
    FROM shop_orders
),
versions AS (
    SELECT order_id, status, loaded_at, change_seq FROM firsts WHERE rn = 1
    UNION ALL
    SELECT DISTINCT order_id, status, loaded_at, change_seq FROM order_updates
),
seq AS (
    SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS n
    FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY change_seq NULLS FIRST)
)
SELECT order_id, from_status, status AS to_status, loaded_at AS changed_at, change_seq
FROM seq WHERE n > 1 AND from_status IS DISTINCT FROM status
