WITH {star}
SELECT f.order_id, f.customer_id, f.order_ts AS order_time, parse_ts(d.signup_date) AS signup_time,
       CAST(CAST(parse_ts(d.signup_date) AS DATE) - CAST(f.order_ts AS DATE) AS INT) AS days_before
FROM fct_orders AS f JOIN dim_customers AS d ON d.customer_id = f.customer_id
WHERE f.order_ts IS NOT NULL AND parse_ts(d.signup_date) IS NOT NULL AND f.order_ts < parse_ts(d.signup_date)
