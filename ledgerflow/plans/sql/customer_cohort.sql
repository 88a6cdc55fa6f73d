WITH {star}
SELECT customer_id, signup_date, strftime(parse_ts(signup_date), '%Y-%m') AS customer_cohort FROM dim_customers
