WITH {star}
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
