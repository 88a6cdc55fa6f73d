WITH {star},
totals AS (
    SELECT customer_id,
           sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS ltv
    FROM fct_orders GROUP BY customer_id
),
report AS (
    SELECT d.customer_id, strftime(parse_ts(d.signup_date), '%Y-%m') AS customer_cohort, coalesce(t.ltv, 0) AS ltv
    FROM dim_customers AS d LEFT JOIN totals AS t ON t.customer_id = d.customer_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY customer_cohort ORDER BY ltv DESC) AS cohort_rank
    FROM report WHERE customer_cohort IS NOT NULL AND ltv <> 0
)
SELECT customer_cohort, customer_id, CAST(ltv AS DOUBLE) AS lifetime_value_usd, CAST(cohort_rank AS BIGINT) AS cohort_rank
FROM ranked WHERE cohort_rank <= 3
