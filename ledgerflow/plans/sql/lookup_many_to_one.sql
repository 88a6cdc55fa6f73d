WITH {star}
SELECT k.order_id, k.currency, k.order_ts AS order_time, r.rate_to_usd
FROM keyed_orders AS k LEFT JOIN valid_rates AS r ON r.currency = k.currency AND r.rate_time = k.order_ts
