WITH {star}
SELECT strftime(parse_ts(d.signup_date), '%Y-%m') AS customer_cohort, strftime(f.order_ts, '%Y-%m') AS order_month,
       count(DISTINCT f.customer_id) AS active_customers, count(*) AS order_count,
       CAST(sum(CAST(f.usd_amount AS DECIMAL(20,2))) AS DOUBLE) AS revenue_usd
FROM fct_orders AS f JOIN dim_customers AS d ON d.customer_id = f.customer_id
WHERE f.status = 'COMPLETED' AND f.order_ts IS NOT NULL AND parse_ts(d.signup_date) IS NOT NULL
GROUP BY 1, 2
