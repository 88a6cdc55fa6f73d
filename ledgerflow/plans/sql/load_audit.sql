WITH {star}
SELECT (SELECT count(*) FROM shop_customers) AS raw_customer_rows,
       (SELECT count(*) FROM dim_customers) AS unique_customers,
       (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM dim_customers) AS duplicates_removed,
       (SELECT count(*) FROM dim_customers WHERE email = 'unknown@domain.com') AS placeholder_emails,
       (SELECT count(*) FROM dim_customers WHERE phone IS NULL) AS missing_phones,
       (SELECT count(*) FROM shop_orders) AS raw_order_rows,
       (SELECT count(*) FROM fct_orders) AS valid_orders,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM fct_orders) AS removed_orders,
       (SELECT count(*) FROM fct_orders WHERE fx_rate_source = 'native_usd') AS native_usd_orders,
       (SELECT count(*) FROM fct_orders WHERE fx_rate_source = 'exact') AS exact_orders,
       (SELECT count(*) FROM fct_orders WHERE fx_rate_source = 'assumed_usd') AS assumed_usd_orders,
       (SELECT count(*) FROM fct_orders WHERE fx_rate_source = 'assumed_usd' AND currency IS NOT NULL)
           AS assumed_with_currency
