WITH {star}
SELECT d.customer_id, d.full_name, d.signup_date FROM dim_customers AS d
WHERE NOT EXISTS (SELECT 1 FROM fct_orders AS f WHERE f.customer_id = d.customer_id)
