SELECT 'customers' AS view_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'exchange_rates', count(*) FROM fx_rates
