WITH arrivals AS (
    SELECT DISTINCT id, read_timestamp(created_at) AS happened_at,
        date_trunc('month', happened_at)::DATE AS txn_month,
        date_sub('microsecond', happened_at, loaded_at) / 3600000000 AS lag_hours,
        loaded_at >= txn_month + INTERVAL '1 month 6 hours' AS after_close,
        if(after_close, amount_usd, 0) AS restated_usd
    FROM card_transactions
)
SELECT txn_month, count(*) AS txn_count,
    count(*) FILTER (lag_hours > 24) AS late_1d_count,
    count(*) FILTER (lag_hours > 168) AS late_7d_count,
    max(lag_hours) AS max_lag_hours,
    count(*) FILTER (after_close) AS after_close_count,
    total(restated_usd) AS after_close_usd
FROM arrivals
WHERE happened_at IS NOT NULL
GROUP BY ALL
