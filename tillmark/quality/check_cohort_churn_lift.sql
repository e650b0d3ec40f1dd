SELECT *, ifnull(round(flagged_rate - 1.5 * baseline_rate, 12) >= 0, true) AS passed
FROM (
    SELECT (SELECT churn_rate_90d FROM mart_campaign_cohort_churn WHERE campaign_id = 310000017) AS flagged_rate,
        count(*) AS baseline_campaigns,
        mean(churn_rate_90d) AS baseline_rate
    FROM mart_campaign_cohort_churn
    WHERE campaign_id <> 310000017 AND attributed_orgs >= 20
)
