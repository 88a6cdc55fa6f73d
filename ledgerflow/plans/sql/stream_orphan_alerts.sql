WITH {star}
SELECT f.order_id, f.customer_id, f.usd_amount, f.loaded_at FROM fct_orders AS f
WHERE f.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_customers AS d WHERE d.customer_id = f.customer_id)
