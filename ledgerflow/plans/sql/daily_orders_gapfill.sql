WITH {star},
daily AS (
    SELECT CAST(order_ts AS DATE) AS order_day, count(*) AS order_count,
           sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS done
    FROM fct_orders WHERE order_ts IS NOT NULL GROUP BY 1
),
days AS (SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM daily)
SELECT d.order_day, coalesce(x.order_count, 0) AS order_count, CAST(coalesce(x.done, 0) AS DOUBLE) AS completed_usd
FROM days AS d LEFT JOIN daily AS x USING (order_day)
