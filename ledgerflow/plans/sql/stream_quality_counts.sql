SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS row_count,
       count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0) AS invalid_amount,
       count(*) FILTER (WHERE parse_ts(order_date) IS NULL) AS invalid_date,
       count(*) FILTER (WHERE currency IS NULL OR ws_strip(currency) = '') AS missing_currency,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'SYSTEM_ERROR')) AS unknown_status
FROM shop_orders GROUP BY 1
