SELECT *, ifnull(late_rate > early_rate, true) AS passed
FROM (
    SELECT max(rate) FILTER (year = 2025) AS early_rate, max(rate) FILTER (year = 2026) AS late_rate
    FROM (
        SELECT year(txn_month) AS year, mean(chargeback_rate) AS rate
        FROM mart_chargeback_rate_by_industry_month
        WHERE is_subscription_box AND month(txn_month) <= 6
        GROUP BY ALL
    )
)
