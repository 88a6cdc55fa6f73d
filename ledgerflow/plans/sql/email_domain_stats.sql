WITH {star}
SELECT lower(regexp_extract(email, '@([^@]*)$', 1)) AS domain, count(*) AS customers
FROM dim_customers WHERE contains(email, '@') AND email <> 'unknown@domain.com' GROUP BY 1
