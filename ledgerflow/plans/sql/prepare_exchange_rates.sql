WITH {star}
SELECT currency, rate_time, rate_to_usd FROM valid_rates
