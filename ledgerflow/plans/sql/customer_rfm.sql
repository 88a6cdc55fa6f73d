WITH {star}
SELECT f.customer_id, max(CAST(f.order_ts AS DATE)) AS last_order_day,
       CAST(DATE '2025-01-01' - max(CAST(f.order_ts AS DATE)) AS INT) AS recency_days,
       count(*) AS frequency, CAST(sum(CAST(f.usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS monetary_usd
FROM fct_orders AS f JOIN dim_customers AS d ON d.customer_id = f.customer_id
WHERE f.status = 'COMPLETED' AND f.order_ts IS NOT NULL
GROUP BY f.customer_id
