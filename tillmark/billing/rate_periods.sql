SELECT currency_code AS code, rate_date AS since,
    lead(rate_date, 1, DATE 'infinity') OVER (PARTITION BY currency_code ORDER BY rate_date, id) AS until,
    usd_per_unit AS rate
FROM fx_rates
WHERE usd_per_unit > 0 AND rate_date IS NOT NULL AND currency_code <> 'USD'
UNION ALL SELECT 'USD', DATE '-infinity', DATE 'infinity', 1
