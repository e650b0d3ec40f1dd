WITH credited AS (
    SELECT DISTINCT ON (organization_id) organization_id AS org_id, marketing_campaign_id AS campaign_id
    FROM campaign_attributions
    WHERE attribution_model = 'last_touch' AND organization_id IS NOT NULL
    ORDER BY touchpoint_at DESC NULLS LAST, marketing_campaign_id DESC NULLS LAST
), cohorts AS (
    SELECT campaign_id, campaign_name, campaign_type, channel, spend_usd, is_bad_fit_campaign,
        started_at AS campaign_start_date, ended_at AS campaign_end_date,
        count(credited.org_id) AS attributed_orgs,
        count(*) FILTER (account_status IN ('active', 'past_due', 'churned', 'suspended')) AS activated_orgs,
        count(*) FILTER (is_churned) AS churned_orgs,
        count(*) FILTER (is_churned AND churned_at < org_created_at + INTERVAL 91 DAY) AS churned_within_90d,
        round(avg(exact(mrr_usd))::DECIMAL(28, 10), 2)::DOUBLE AS avg_org_mrr_usd
    FROM stg_marketing_campaigns
    LEFT JOIN credited USING (campaign_id)
    LEFT JOIN mart_org_summary USING (org_id)
    GROUP BY ALL
)
SELECT *,
    round((churned_within_90d / nullif(attributed_orgs, 0))::DECIMAL(28, 12), 4)::DOUBLE AS churn_rate_90d,
    round((spend_usd / nullif(activated_orgs, 0))::DECIMAL(28, 7), 2)::DOUBLE AS cac_usd
FROM cohorts
