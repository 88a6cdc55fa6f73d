SELECT customer_id, source_seq, email AS email_raw, coalesce(nullif(ws_strip(email), ''), 'unknown@domain.com') AS email
FROM shop_customers
