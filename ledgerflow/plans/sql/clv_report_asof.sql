WITH {star},
asof_rates AS (
    SELECT k.order_id, r.rate_time, r.rate_to_usd
    FROM keyed_orders AS k ASOF LEFT JOIN valid_rates AS r ON r.currency = k.currency AND k.order_ts >= r.rate_time
),
asof_facts AS (
    SELECT k.customer_id, k.status,
           CASE WHEN k.currency = 'USD' THEN 'native_usd'
                WHEN a.rate_to_usd IS NOT NULL AND k.order_ts IS NOT NULL AND a.rate_time = k.order_ts THEN 'exact'
                WHEN a.rate_to_usd IS NOT NULL AND k.order_ts IS NOT NULL THEN 'prior'
                ELSE 'assumed_usd' END AS fx_rate_source,
           round_even(k.total_amount * (CASE WHEN k.currency <> 'USD' AND a.rate_to_usd IS NOT NULL AND k.order_ts IS NOT NULL
                                              THEN a.rate_to_usd ELSE 1.0 END) * 100, 0) / 100 AS usd_amount
    FROM keyed_orders AS k JOIN asof_rates AS a USING (order_id)
),
totals AS (
    SELECT customer_id, count(*) AS total_orders_placed,
           sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS ltv,
           sum(CASE WHEN status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'
                    THEN CAST(usd_amount AS DECIMAL(20,2)) ELSE 0 END) AS assumed
    FROM asof_facts GROUP BY customer_id
)
SELECT d.customer_id, d.full_name,
       CAST(coalesce(t.total_orders_placed, 0) AS BIGINT) AS total_orders_placed,
       CAST(coalesce(t.ltv, 0) AS DOUBLE) AS lifetime_value_usd,
       strftime(parse_ts(d.signup_date), '%Y-%m') AS customer_cohort,
       CAST(coalesce(t.assumed, 0) AS DOUBLE) AS assumed_fx_value_usd,
       CAST(rank() OVER (ORDER BY coalesce(t.ltv, 0) DESC) AS BIGINT) AS clv_rank
FROM dim_customers AS d LEFT JOIN totals AS t ON t.customer_id = d.customer_id
