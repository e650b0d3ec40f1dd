SELECT * REPLACE (
        read_double(budget_usd) AS budget_usd,
        read_double(spend_usd) AS spend_usd,
        read_bigint(activated_count) AS activated_count,
        read_bigint(churned_within_90d_count) AS churned_within_90d_count,
        read_double(cac_usd) AS cac_usd,
        read_date(started_at) AS started_at,
        read_date(ended_at) AS ended_at
    ) RENAME (id AS campaign_id, name AS campaign_name),
    CASE WHEN signups_count <> 0 THEN read_double(raw.churned_within_90d_count) / signups_count END
        AS churn_rate_90d,
    raw.id = 310000017 AS is_bad_fit_campaign
FROM marketing_campaigns AS raw
