WITH rows AS (
    SELECT order_id, CAST(parse_ts(order_date) AS TIMESTAMPTZ) AS order_time, loaded_at,
           (epoch_us(loaded_at) - epoch_us(parse_ts(order_date))) / 3600000000.0 AS delay_hours
    FROM shop_orders WHERE parse_ts(order_date) IS NOT NULL
)
SELECT * FROM rows WHERE delay_hours > 48
