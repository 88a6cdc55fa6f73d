WITH {star}
SELECT customer_id, count(*) AS total_orders_placed,
       CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN CAST(usd_amount AS DECIMAL(20,2)) END), 0) AS DOUBLE)
           AS lifetime_value_usd,
       CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'
                              THEN CAST(usd_amount AS DECIMAL(20,2)) END), 0) AS DOUBLE) AS assumed_fx_value_usd
FROM fct_orders GROUP BY customer_id
