WITH {star}
SELECT currency, rate_time, count(*) AS rate_count FROM valid_rates GROUP BY ALL HAVING count(*) > 1
