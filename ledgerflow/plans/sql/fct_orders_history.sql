WITH {star_history}
SELECT f.order_id, f.loaded_at AS valid_from, v.valid_to, f.customer_id, f.order_date, f.total_amount,
       f.currency, f.status, f.exchange_rate, f.usd_amount, f.fx_rate_source
FROM fct_orders AS f JOIN latest_orders AS v ON v.order_id = f.order_id AND v.loaded_at = f.loaded_at
