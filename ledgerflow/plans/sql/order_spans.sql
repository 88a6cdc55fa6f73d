-- Order versions that were ever current, with the landing time of the version that ended each.
latest_versions AS (
    SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, CAST(NULL AS BIGINT) AS change_seq
    FROM shop_orders
    UNION ALL
    SELECT DISTINCT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, change_seq FROM order_updates
),
order_spans AS (
    SELECT *, min(loaded_at) OVER (
        PARTITION BY order_id ORDER BY change_seq NULLS FIRST, loaded_at
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM latest_versions
),
latest_orders AS (
    SELECT * FROM order_spans WHERE valid_to IS NULL OR valid_to > loaded_at
),
