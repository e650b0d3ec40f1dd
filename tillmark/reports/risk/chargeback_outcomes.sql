SELECT reason_category, network,
    CASE WHEN responded_at IS NULL THEN 'none' WHEN responded_at > respond_by THEN 'late' ELSE 'on_time' END
        AS response,
    count(*) AS chargeback_count,
    count(*) FILTER (merchant_won) AS won_count,
    count(*) FILTER (merchant_lost) AS lost_count,
    count(*) FILTER (has_financial_loss) AS financial_loss_count,
    won_count / nullif(won_count + lost_count, 0) AS win_rate,
    median(date_sub('microsecond', received_at, resolved_at) / 86400000000) AS median_days_to_resolve
FROM (SELECT DISTINCT * FROM stg_chargebacks)
GROUP BY 1, 2, 3
