WITH {star}
SELECT currency, rate_time, rate_to_usd, lag(rate_to_usd) OVER w AS prev_rate,
       rate_to_usd / lag(rate_to_usd) OVER w - 1 AS pct_change
FROM valid_rates WINDOW w AS (PARTITION BY currency ORDER BY rate_time)
