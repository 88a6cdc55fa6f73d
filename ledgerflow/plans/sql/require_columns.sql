SELECT customer_id, full_name, email, phone, signup_date, source_seq FROM shop_customers
