WITH {star}
SELECT (SELECT count(*) FROM shop_customers) AS raw_customer_rows,
       (SELECT count(*) FROM dim_customers) AS unique_customers,
       (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM dim_customers) AS duplicates_removed,
       (SELECT count(*) FROM dim_customers WHERE email = 'unknown@domain.com') AS placeholder_emails,
       (SELECT count(*) FROM dim_customers WHERE phone IS NULL) AS missing_phones
