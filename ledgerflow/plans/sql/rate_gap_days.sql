WITH {star},
days AS (SELECT DISTINCT currency, CAST(rate_time AS DATE) AS d FROM valid_rates),
nxt AS (SELECT currency, d, lead(d) OVER (PARTITION BY currency ORDER BY d) AS n FROM days)
SELECT currency, d AS last_rate_day, n AS next_rate_day, CAST(n - d - 1 AS INT) AS missing_days
FROM nxt WHERE n - d > 1
