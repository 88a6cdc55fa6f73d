WITH {star},
c AS (
    SELECT (SELECT count(*) FROM fct_orders) AS fact_rows,
           (SELECT count(*) FROM fct_orders AS f JOIN dim_customers AS d ON d.customer_id = f.customer_id) AS report_orders,
           (SELECT count(*) FROM fct_orders AS f WHERE f.customer_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM dim_customers AS d WHERE d.customer_id = f.customer_id)) AS orphan_facts,
           (SELECT count(*) FROM fct_orders WHERE customer_id IS NULL) AS null_customer_facts
)
SELECT fact_rows, report_orders, orphan_facts, null_customer_facts,
       fact_rows = report_orders + orphan_facts + null_customer_facts AS balanced
FROM c
