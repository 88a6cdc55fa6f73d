SELECT currency, date, count(*) AS rate_count FROM fx_rates GROUP BY currency, date HAVING count(*) > 1
