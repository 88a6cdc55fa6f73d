WITH {star},
asof_rates AS (
    SELECT k.order_id, r.rate_time, r.rate_to_usd
    FROM keyed_orders AS k ASOF LEFT JOIN valid_rates AS r
      ON r.currency = k.currency AND k.order_ts >= r.rate_time
),
asof_orders AS (
    SELECT k.*, a.rate_time AS found_time, a.rate_to_usd AS found_rate
    FROM keyed_orders AS k JOIN asof_rates AS a USING (order_id)
),
labelled AS (
    SELECT *,
           CASE WHEN currency = 'USD' THEN 'native_usd'
                WHEN found_rate IS NOT NULL AND order_ts IS NOT NULL AND found_time = order_ts THEN 'exact'
                WHEN found_rate IS NOT NULL AND order_ts IS NOT NULL THEN 'prior'
                ELSE 'assumed_usd' END AS fx_rate_source
    FROM asof_orders
)
SELECT order_id, currency,
       CASE WHEN fx_rate_source IN ('exact', 'prior') THEN found_time END AS rate_time,
       CASE WHEN fx_rate_source IN ('exact', 'prior') THEN found_rate ELSE 1.0 END AS exchange_rate,
       round_even(total_amount * (CASE WHEN fx_rate_source IN ('exact', 'prior') THEN found_rate ELSE 1.0 END) * 100, 0) / 100
           AS usd_amount,
       fx_rate_source
FROM labelled
