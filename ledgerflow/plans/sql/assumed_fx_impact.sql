WITH {star},
asof_rates AS (
    SELECT k.order_id, r.rate_time, r.rate_to_usd
    FROM keyed_orders AS k ASOF LEFT JOIN valid_rates AS r ON r.currency = k.currency AND k.order_ts >= r.rate_time
),
assumed AS (
    SELECT f.order_id, f.currency, f.usd_amount,
           a.rate_to_usd IS NOT NULL AND f.order_ts IS NOT NULL AS repriceable,
           round_even(f.total_amount * a.rate_to_usd * 100, 0) / 100 AS repriced
    FROM fct_orders AS f JOIN asof_rates AS a USING (order_id)
    WHERE f.fx_rate_source = 'assumed_usd' AND f.currency IS NOT NULL
)
SELECT currency, count(*) AS assumed_orders, CAST(sum(CAST(usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS booked_usd,
       count(*) FILTER (WHERE repriceable) AS repriceable_orders,
       CAST(sum(CAST(CASE WHEN repriceable THEN repriced ELSE usd_amount END AS DECIMAL(20,2))) AS DOUBLE) AS repriced_usd
FROM assumed GROUP BY currency
