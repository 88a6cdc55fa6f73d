WITH versions AS (
    SELECT DISTINCT customer_id, source_seq, full_name, email, phone, signup_date
    FROM shop_customers WHERE customer_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY parse_ts(signup_date) NULLS FIRST, source_seq) AS version_no,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM versions
)
SELECT customer_id, CAST(version_no AS INT) AS version_no, source_seq, full_name,
       coalesce(nullif(ws_strip(email), ''), 'unknown@domain.com') AS email,
       nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone,
       signup_date, version_no = n AS is_current
FROM ranked
