WITH {star},
totals AS (
    SELECT customer_id,
           sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS ltv
    FROM fct_orders GROUP BY customer_id
),
report AS (
    SELECT coalesce(t.ltv, 0) AS ltv FROM dim_customers AS d LEFT JOIN totals AS t ON t.customer_id = d.customer_id
),
ranked AS (
    SELECT ltv, CAST(1 + floor(10 * (rank() OVER (ORDER BY ltv DESC) - 1) / count(*) OVER ()) AS INT) AS decile FROM report
)
SELECT decile, count(*) AS customers, CAST(sum(ltv) AS DOUBLE) AS value_usd,
       CAST(min(ltv) AS DOUBLE) AS min_value_usd, CAST(max(ltv) AS DOUBLE) AS max_value_usd
FROM ranked GROUP BY decile
