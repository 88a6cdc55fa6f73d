SELECT customer_id, '[' || full_name || ']' AS full_name_raw
FROM shop_customers WHERE full_name IS NULL OR full_name <> trim(full_name, ' ')
