SELECT currency, min(date) AS first_date, max(date) AS last_date, count(*) AS rate_days
FROM fx_rates GROUP BY currency
