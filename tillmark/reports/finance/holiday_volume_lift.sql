WITH sales AS (
    SELECT sector, year(created_at) AS txn_year, is_q4,
        if(is_q4, amount_usd, 0) AS holiday_usd, if(is_q4, 0, amount_usd) AS other_usd
    FROM approved_sales
    LEFT JOIN stg_organizations USING (org_id)
    LEFT JOIN industries ON industries.id = industry_id
)
SELECT sector, txn_year,
    count(*) FILTER (is_q4) AS holiday_sales,
    count(*) FILTER (NOT is_q4) AS other_sales,
    total(holiday_usd) / 61 AS holiday_daily_usd,
    total(other_usd) / (276 + day(last_day(make_date(txn_year, 2, 1)))) AS other_daily_usd,
    holiday_daily_usd / nullif(other_daily_usd, 0) AS lift
FROM sales
GROUP BY sector, txn_year
HAVING holiday_sales > 0
