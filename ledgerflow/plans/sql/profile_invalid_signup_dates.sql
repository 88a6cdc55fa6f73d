SELECT customer_id, signup_date FROM shop_customers WHERE NOT strict_iso(signup_date)
