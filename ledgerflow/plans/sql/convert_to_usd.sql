WITH {star},
all_orders AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
           nullif(upper(ws_strip(o.currency)), '') AS currency, o.status, o.loaded_at,
           parse_ts(o.order_date) AS order_ts
    FROM shop_orders AS o
),
joined AS (
    SELECT a.*, CASE WHEN a.currency = 'USD' THEN 1.0 WHEN r.rate_to_usd IS NOT NULL THEN r.rate_to_usd ELSE 1.0 END AS rate,
           CASE WHEN a.currency = 'USD' THEN 'native_usd' WHEN r.rate_to_usd IS NOT NULL THEN 'exact' ELSE 'assumed_usd' END AS src
    FROM all_orders AS a LEFT JOIN valid_rates AS r ON r.currency = a.currency AND r.rate_time = a.order_ts
)
SELECT order_id, customer_id, order_date, total_amount, currency, status, loaded_at, rate AS exchange_rate,
       round_even(total_amount * rate * 100, 0) / 100 AS usd_amount, src AS fx_rate_source
FROM joined
