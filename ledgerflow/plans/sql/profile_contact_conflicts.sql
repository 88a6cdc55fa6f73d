WITH versions AS (
    SELECT DISTINCT customer_id, source_seq,
           coalesce(nullif(ws_strip(email), ''), 'unknown@domain.com') AS email,
           nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone
    FROM shop_customers WHERE customer_id IS NOT NULL
),
per AS (
    SELECT customer_id, count(*) AS versions, count(DISTINCT email) AS distinct_emails,
           count(DISTINCT phone) AS distinct_phones
    FROM versions GROUP BY customer_id
)
SELECT * FROM per WHERE versions >= 2 AND (distinct_emails > 1 OR distinct_phones > 1)
