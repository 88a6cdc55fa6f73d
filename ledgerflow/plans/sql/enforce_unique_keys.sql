WITH {star}
SELECT 'dim_customers' AS table_name, customer_id AS key_value, count(*) AS key_count FROM dim_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders', order_id, count(*) FROM fct_orders GROUP BY order_id HAVING count(*) > 1
