-- Shared definitions (DuckDB dialect) of the cleaned star schema, used by the reference
-- SQL of each report. ws_strip removes Unicode whitespace at both ends; parse_ts applies
-- the cleaning date rule.
dim_ranked AS (
    SELECT c.*,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY parse_ts(signup_date) DESC NULLS LAST, source_seq DESC) AS rn
    FROM shop_customers AS c
),
dim_customers AS (
    SELECT customer_id, full_name,
           coalesce(nullif(ws_strip(email), ''), 'unknown@domain.com') AS email,
           nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone,
           signup_date
    FROM dim_ranked WHERE rn = 1
),
valid_rates AS (
    SELECT nullif(upper(ws_strip(currency)), '') AS currency,
           parse_ts(date) AS rate_time, rate_to_usd
    FROM fx_rates
    WHERE nullif(upper(ws_strip(currency)), '') IS NOT NULL AND parse_ts(date) IS NOT NULL
      AND rate_to_usd > 0 AND NOT isnan(rate_to_usd)
),
keyed_orders AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
           nullif(upper(ws_strip(o.currency)), '') AS currency,
           o.status, o.loaded_at, parse_ts(o.order_date) AS order_ts
    FROM shop_orders AS o
    WHERE o.total_amount > 0 AND NOT isnan(o.total_amount)
),
fct_orders AS (
    SELECT k.order_id, k.customer_id, k.order_date, k.total_amount, k.currency, k.status,
           k.loaded_at,
           CASE WHEN k.currency = 'USD' THEN 1.0 WHEN r.rate_to_usd IS NOT NULL THEN r.rate_to_usd
                ELSE 1.0 END AS exchange_rate,
           round_even(k.total_amount * (CASE WHEN k.currency = 'USD' THEN 1.0
                WHEN r.rate_to_usd IS NOT NULL THEN r.rate_to_usd ELSE 1.0 END) * 100, 0) / 100
               AS usd_amount,
           CASE WHEN k.currency = 'USD' THEN 'native_usd' WHEN r.rate_to_usd IS NOT NULL THEN 'exact'
                ELSE 'assumed_usd' END AS fx_rate_source,
           k.order_ts
    FROM keyed_orders AS k
    LEFT JOIN valid_rates AS r ON r.currency = k.currency AND r.rate_time = k.order_ts
)
