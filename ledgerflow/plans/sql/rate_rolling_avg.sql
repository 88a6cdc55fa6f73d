WITH {star}
SELECT a.currency, a.rate_time, a.rate_to_usd, count(*) AS rates_in_window, avg(b.rate_to_usd) AS avg_7d
FROM valid_rates AS a JOIN valid_rates AS b
  ON b.currency = a.currency AND b.rate_time > a.rate_time - INTERVAL 7 DAY AND b.rate_time <= a.rate_time
GROUP BY a.currency, a.rate_time, a.rate_to_usd
