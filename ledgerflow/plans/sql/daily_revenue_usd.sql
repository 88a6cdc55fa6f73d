WITH {star}
SELECT CAST(order_ts AS DATE) AS order_day, count(*) AS order_count,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       CAST(coalesce(sum(CAST(usd_amount AS DECIMAL(20,2))) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE) AS revenue_usd,
       CAST(coalesce(sum(CAST(usd_amount AS DECIMAL(20,2))) FILTER (WHERE status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'), 0) AS DOUBLE)
           AS assumed_revenue_usd
FROM fct_orders WHERE order_ts IS NOT NULL GROUP BY 1
