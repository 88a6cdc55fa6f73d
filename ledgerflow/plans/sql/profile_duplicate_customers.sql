SELECT customer_id, count(*) AS record_count,
       string_agg(signup_date, ' | ' ORDER BY source_seq, signup_date) AS signup_dates
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
