SELECT customer_id, source_seq, phone AS phone_raw, nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone
FROM shop_customers
