WITH times (source_name, seen_at) AS (
    SELECT 'card_transactions', loaded_at FROM card_transactions
    UNION ALL SELECT 'chargebacks', loaded_at FROM chargebacks
    UNION ALL SELECT 'payments', loaded_at FROM payments
    UNION ALL SELECT 'billing_payments', loaded_at FROM billing_payments
    UNION ALL SELECT 'kyc_kyb_check_steps', ifnull(read_timestamp(completed_at), read_timestamp(started_at))
    FROM kyc_kyb_check_steps
    UNION ALL SELECT 'sanctions_screenings', read_timestamp(screened_at) FROM sanctions_screenings
    UNION ALL SELECT 'org_records', ifnull(touchpoint_at, read_timestamp(created_at)) FROM org_records
), feeds (source_name, clock) AS (
    VALUES ('card_transactions', 'loaded_at'), ('chargebacks', 'loaded_at'), ('payments', 'loaded_at'),
        ('billing_payments', 'loaded_at'), ('kyc_kyb_check_steps', 'completed_at or started_at'),
        ('sanctions_screenings', 'screened_at'), ('org_records', 'touchpoint_at or created_at')
)
SELECT source_name, clock, max(seen_at) AS last_seen_at,
    count(*) FILTER (seen_at > TIMESTAMP '2026-06-29') AS rows_last_day,
    (count(*) FILTER (seen_at > TIMESTAMP '2026-06-01') - rows_last_day) / 28 AS usual_rows_per_day,
    date_sub('microsecond', last_seen_at, TIMESTAMP '2026-06-30') / 3600000000 AS hours_silent,
    CASE WHEN hours_silent <= 12 THEN 'pass' WHEN hours_silent <= 36 THEN 'warn' ELSE 'error' END AS status
FROM feeds LEFT JOIN (SELECT * FROM times WHERE seen_at <= TIMESTAMP '2026-06-30') USING (source_name)
GROUP BY source_name, clock
