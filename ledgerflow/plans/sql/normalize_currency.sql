SELECT order_id, currency AS currency_raw, nullif(upper(ws_strip(currency)), '') AS currency FROM shop_orders
