WITH versions AS (
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at,
           CAST(NULL AS BIGINT) AS change_seq, 0 AS is_change FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, change_seq, 1 FROM order_updates
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY is_change DESC, change_seq DESC, loaded_at DESC) AS rn,
           max(1 - is_change) OVER (PARTITION BY order_id) + count(DISTINCT change_seq) OVER (PARTITION BY order_id) AS version_count
    FROM versions
)
SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, change_seq,
       CAST(version_count AS BIGINT) AS version_count
FROM ranked WHERE rn = 1
