WITH {star},
sizes AS (SELECT strftime(parse_ts(signup_date), '%Y-%m') AS customer_cohort, count(*) AS cohort_size
          FROM dim_customers WHERE customer_id IS NOT NULL AND parse_ts(signup_date) IS NOT NULL GROUP BY 1),
active AS (
    SELECT strftime(parse_ts(d.signup_date), '%Y-%m') AS customer_cohort,
           CAST((year(f.order_ts) * 12 + month(f.order_ts)) - (year(parse_ts(d.signup_date)) * 12 + month(parse_ts(d.signup_date))) AS INT)
               AS months_since_signup,
           count(DISTINCT f.customer_id) AS active_customers
    FROM fct_orders AS f JOIN dim_customers AS d ON d.customer_id = f.customer_id
    WHERE f.status = 'COMPLETED' AND f.order_ts IS NOT NULL AND parse_ts(d.signup_date) IS NOT NULL
    GROUP BY 1, 2 HAVING months_since_signup >= 0
)
SELECT a.customer_cohort, a.months_since_signup, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM active AS a JOIN sizes AS s USING (customer_cohort)
