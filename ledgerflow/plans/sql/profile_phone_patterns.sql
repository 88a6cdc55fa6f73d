SELECT customer_id, phone,
       CASE WHEN phone IS NULL OR trim(phone, ' ') = '' THEN 'missing'
            WHEN regexp_matches(phone, '[A-Za-z]') THEN 'contains letters'
            WHEN regexp_matches(phone, '[^0-9]') THEN 'has formatting characters'
            ELSE 'digits only' END AS phone_pattern
FROM shop_customers
