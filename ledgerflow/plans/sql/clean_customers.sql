WITH {star}
SELECT customer_id, full_name, email, phone, signup_date FROM dim_customers
