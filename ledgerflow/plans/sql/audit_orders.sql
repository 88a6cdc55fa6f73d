WITH {star}
SELECT (SELECT count(*) FROM shop_orders) AS raw_order_rows, (SELECT count(*) FROM fct_orders) AS valid_orders,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM fct_orders) AS removed_orders
