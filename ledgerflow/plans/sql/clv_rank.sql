WITH {star},
totals AS (
    SELECT customer_id, sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS ltv
    FROM fct_orders GROUP BY customer_id
)
SELECT d.customer_id, CAST(coalesce(t.ltv, 0) AS DOUBLE) AS lifetime_value_usd,
       CAST(rank() OVER (ORDER BY coalesce(t.ltv, 0) DESC) AS BIGINT) AS clv_rank
FROM dim_customers AS d LEFT JOIN totals AS t ON t.customer_id = d.customer_id
