WITH {star},
codes AS (SELECT currency, count(*) AS order_count FROM fct_orders
          WHERE currency IS NOT NULL AND currency <> 'USD' GROUP BY currency),
days AS (SELECT currency, count(DISTINCT CAST(rate_time AS DATE)) AS rate_days FROM valid_rates GROUP BY currency)
SELECT c.currency, c.order_count, coalesce(d.rate_days, 0) AS rate_days FROM codes AS c LEFT JOIN days AS d USING (currency)
