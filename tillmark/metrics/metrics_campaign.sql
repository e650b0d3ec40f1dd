SELECT grouping(channel) = 1 AS is_total, metric_time, channel,
    sum(exact(spend_usd))::DOUBLE AS total_campaign_spend,
    sum(attributed_orgs)::BIGINT AS total_attributed_orgs,
    sum(churned_within_90d)::BIGINT AS total_churned_within_90d,
    mean(churn_rate_90d) AS avg_churn_rate_90d,
    mean(cac_usd) AS avg_cac
FROM (SELECT *, date_trunc('year', campaign_start_date)::DATE AS metric_time FROM mart_campaign_cohort_churn)
GROUP BY GROUPING SETS ((metric_time, channel), ())
