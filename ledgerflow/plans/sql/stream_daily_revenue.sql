WITH {star},
rows AS (
    SELECT CAST(order_ts AS DATE) AS order_day, status, usd_amount,
           epoch_us(loaded_at) >= epoch_us(CAST(CAST(order_ts AS DATE) + INTERVAL 4 DAY AS TIMESTAMP)) AS late
    FROM fct_orders WHERE order_ts IS NOT NULL
)
SELECT order_day, count(*) FILTER (WHERE status = 'COMPLETED' AND NOT late) AS completed_orders,
       CAST(coalesce(sum(CAST(usd_amount AS DECIMAL(20,2))) FILTER (WHERE status = 'COMPLETED' AND NOT late), 0) AS DOUBLE) AS revenue_usd,
       count(*) FILTER (WHERE late) AS late_rows
FROM rows GROUP BY order_day
