SELECT '[' || coalesce(currency, 'NULL') || ']' AS currency_raw, count(*) AS order_count
FROM shop_orders GROUP BY currency
