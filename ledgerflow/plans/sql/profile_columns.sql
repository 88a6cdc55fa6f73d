SELECT 'customers' AS source, CAST(p AS INT) AS position, column_name, data_type, null_count FROM (
    SELECT 1 AS p, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) - count(customer_id) AS null_count FROM shop_customers
    UNION ALL SELECT 2, 'full_name', 'string', count(*) - count(full_name) FROM shop_customers
    UNION ALL SELECT 3, 'email', 'string', count(*) - count(email) FROM shop_customers
    UNION ALL SELECT 4, 'phone', 'string', count(*) - count(phone) FROM shop_customers
    UNION ALL SELECT 5, 'signup_date', 'string', count(*) - count(signup_date) FROM shop_customers
    UNION ALL SELECT 6, 'source_seq', 'bigint', count(*) - count(source_seq) FROM shop_customers)
UNION ALL
SELECT 'orders', CAST(p AS INT), column_name, data_type, null_count FROM (
    SELECT 1 AS p, 'order_id' AS column_name, 'bigint' AS data_type, count(*) - count(order_id) AS null_count FROM shop_orders
    UNION ALL SELECT 2, 'customer_id', 'bigint', count(*) - count(customer_id) FROM shop_orders
    UNION ALL SELECT 3, 'order_date', 'string', count(*) - count(order_date) FROM shop_orders
    UNION ALL SELECT 4, 'total_amount', 'double', count(*) - count(total_amount) FROM shop_orders
    UNION ALL SELECT 5, 'currency', 'string', count(*) - count(currency) FROM shop_orders
    UNION ALL SELECT 6, 'status', 'string', count(*) - count(status) FROM shop_orders
    UNION ALL SELECT 7, 'loaded_at', 'timestamp', count(*) - count(loaded_at) FROM shop_orders)
UNION ALL
SELECT 'exchange_rates', CAST(p AS INT), column_name, data_type, null_count FROM (
    SELECT 1 AS p, 'currency' AS column_name, 'string' AS data_type, count(*) - count(currency) AS null_count FROM fx_rates
    UNION ALL SELECT 2, 'rate_to_usd', 'double', count(*) - count(rate_to_usd) FROM fx_rates
    UNION ALL SELECT 3, 'date', 'string', count(*) - count(date) FROM fx_rates)
