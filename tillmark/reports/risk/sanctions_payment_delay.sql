SELECT initiated_month,
    CASE WHEN NOT was_sanctions_screened THEN 'not_screened' WHEN id IS NULL THEN 'unmatched' ELSE outcome END
        AS screening_result,
    count(*) AS payment_count,
    total(amount_usd) AS volume_usd,
    count(*) FILTER (status = 'completed') AS completed_count,
    mean(hours_taken) AS avg_hours_to_complete,
    count(*) FILTER (hours_taken > 72) AS over_72h_count
FROM (SELECT *, if(status = 'completed', hours_to_complete, NULL) AS hours_taken FROM current_payments)
LEFT JOIN (SELECT DISTINCT id, outcome FROM sanctions_screenings) ON id = sanctions_screening_id
GROUP BY ALL
