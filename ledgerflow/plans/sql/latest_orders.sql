-- Latest version of every order: first delivery, then the change feed by change_seq.
latest_versions AS (
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at,
           CAST(NULL AS BIGINT) AS change_seq, 0 AS is_change FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, change_seq, 1 FROM order_updates
),
latest_orders AS (
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY is_change DESC, change_seq DESC, loaded_at DESC) AS rn
        FROM latest_versions) WHERE rn = 1
),
