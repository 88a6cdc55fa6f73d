WITH {star}
SELECT f.order_id, f.customer_id, f.status, f.usd_amount FROM fct_orders AS f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers AS d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id)
