WITH {star},
asof_rates AS (
    SELECT k.order_id, k.currency, k.order_ts, k.total_amount, r.rate_time, r.rate_to_usd
    FROM keyed_orders AS k ASOF LEFT JOIN valid_rates AS r ON r.currency = k.currency AND k.order_ts >= r.rate_time
),
prior AS (
    SELECT currency, CAST(CAST(order_ts AS DATE) - CAST(rate_time AS DATE) AS INT) AS age_days,
           round_even(total_amount * rate_to_usd * 100, 0) / 100 AS usd_amount
    FROM asof_rates
    WHERE currency <> 'USD' AND rate_to_usd IS NOT NULL AND order_ts IS NOT NULL AND rate_time < order_ts
)
SELECT currency,
       CASE WHEN age_days >= 31 THEN '>30d' WHEN age_days >= 8 THEN '8-30d' WHEN age_days >= 4 THEN '4-7d'
            WHEN age_days >= 2 THEN '2-3d' ELSE '1d' END AS age_band,
       count(*) AS orders, CAST(sum(CAST(usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS usd_total,
       CAST(max(age_days) AS INT) AS max_age_days
FROM prior GROUP BY 1, 2
