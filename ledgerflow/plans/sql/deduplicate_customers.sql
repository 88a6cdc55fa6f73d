WITH {star}
SELECT customer_id, full_name, email, phone, signup_date, source_seq FROM dim_ranked WHERE rn = 1
