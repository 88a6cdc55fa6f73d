WITH {star}
SELECT CAST(length(phone) AS INT) AS digit_count, count(*) AS customers FROM dim_customers GROUP BY 1
