SELECT count(*) AS total_rows,
       CAST(sum(CAST(email IS NULL AS INT)) AS BIGINT) AS null_email,
       CAST(sum(CAST(trim(email, ' ') = '' AS INT)) AS BIGINT) AS blank_email,
       CAST(sum(CAST(email IS NOT NULL AND trim(email, ' ') <> '' AND email NOT LIKE '%_@_%._%' AS INT)) AS BIGINT)
           AS malformed_email
FROM shop_customers
