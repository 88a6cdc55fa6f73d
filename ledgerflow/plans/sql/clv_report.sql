WITH {star},
totals AS (
    SELECT customer_id, count(*) AS total_orders_placed,
           sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS ltv,
           sum(CASE WHEN status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'
                    THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS assumed
    FROM fct_orders GROUP BY customer_id
)
SELECT d.customer_id, d.full_name,
       CAST(coalesce(t.total_orders_placed, 0) AS BIGINT) AS total_orders_placed,
       CAST(coalesce(t.ltv, 0) AS DOUBLE) AS lifetime_value_usd,
       strftime(parse_ts(d.signup_date), '%Y-%m') AS customer_cohort,
       CAST(coalesce(t.assumed, 0) AS DOUBLE) AS assumed_fx_value_usd,
       CAST(rank() OVER (ORDER BY coalesce(t.ltv, 0) DESC) AS BIGINT) AS clv_rank
FROM dim_customers AS d LEFT JOIN totals AS t ON t.customer_id = d.customer_id
