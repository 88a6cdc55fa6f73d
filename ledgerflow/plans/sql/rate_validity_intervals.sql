WITH {star}
SELECT currency, rate_time AS valid_from,
       lead(rate_time) OVER (PARTITION BY currency ORDER BY rate_time) AS valid_to, rate_to_usd
FROM valid_rates
