WITH
rows AS (
    SELECT (epoch_us(loaded_at) - epoch_us(CAST(parse_ts(order_date) AS TIMESTAMP))) / 3600000000.0 AS h
    FROM shop_orders WHERE parse_ts(order_date) IS NOT NULL
)
SELECT CASE WHEN h < 0 THEN 'early' WHEN h < 1 THEN '<1h' WHEN h < 6 THEN '1h-6h' WHEN h < 24 THEN '6h-24h'
            WHEN h < 168 THEN '1d-7d' WHEN h < 720 THEN '7d-30d' ELSE '>30d' END AS band,
       count(*) AS row_count, max(h) AS max_delay_hours
FROM rows GROUP BY 1
