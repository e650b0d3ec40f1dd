WITH counted (table_name, column_name, check_name, severity, failures) AS (
    SELECT 'mart_org_summary', 'org_id', 'unique', 'error', count(*)
    FROM (SELECT org_id FROM mart_org_summary GROUP BY org_id HAVING count(org_id) > 1)
    UNION ALL SELECT 'mart_org_summary', 'org_id', 'not_null', 'error', count(*)
    FROM mart_org_summary WHERE org_id IS NULL
    UNION ALL SELECT 'mart_org_summary', 'mrr_usd', 'not_null', 'error', count(*)
    FROM mart_org_summary WHERE mrr_usd IS NULL
    UNION ALL SELECT 'mart_org_summary', 'health_score', 'not_null', 'warn', count(*)
    FROM mart_org_summary WHERE health_score IS NULL
    UNION ALL
    SELECT 'mart_org_summary', 'account_status', 'accepted_values', 'warn', count(DISTINCT account_status)
    FROM mart_org_summary
    WHERE account_status NOT IN
        ('active', 'past_due', 'suspended', 'churned', 'trial', 'trial_expired', 'kyc_stalled')
    UNION ALL SELECT 'mart_org_summary', 'plan_tier', 'accepted_values', 'warn', count(DISTINCT plan_tier)
    FROM mart_org_summary
    WHERE plan_tier NOT IN
        ('trial', 'starter', 'growth', 'growth_2025', 'business', 'enterprise', 'legacy_2023')
    UNION ALL SELECT 'mart_campaign_cohort_churn', 'campaign_id', 'unique', 'error', count(*)
    FROM (SELECT campaign_id FROM mart_campaign_cohort_churn GROUP BY ALL HAVING count(campaign_id) > 1)
    UNION ALL SELECT 'mart_campaign_cohort_churn', 'campaign_id', 'not_null', 'error', count(*)
    FROM mart_campaign_cohort_churn WHERE campaign_id IS NULL
    UNION ALL SELECT 'mart_campaign_cohort_churn', 'churn_rate_90d', 'not_null', 'warn', count(*)
    FROM mart_campaign_cohort_churn WHERE churn_rate_90d IS NULL
    UNION ALL SELECT 'mart_campaign_cohort_churn', 'churn_rate_90d', 'cohort_churn_lift', 'error', count(*)
    FROM check_cohort_churn_lift WHERE NOT passed
    UNION ALL SELECT 'mart_activation_funnel', 'org_id', 'unique', 'error', count(*)
    FROM (SELECT org_id FROM mart_activation_funnel GROUP BY org_id HAVING count(org_id) > 1)
    UNION ALL SELECT 'mart_activation_funnel', 'org_id', 'not_null', 'error', count(*)
    FROM mart_activation_funnel WHERE org_id IS NULL
    UNION ALL
    SELECT 'mart_card_interchange_by_processor_month', 'avg_interchange_bps', 'not_null', 'error', count(*)
    FROM mart_card_interchange_by_processor_month WHERE avg_interchange_bps IS NULL
    UNION ALL
    SELECT 'mart_card_interchange_by_processor_month', 'helios_volume_share', 'not_null', 'error', count(*)
    FROM mart_card_interchange_by_processor_month WHERE helios_volume_share IS NULL
    UNION ALL
    SELECT 'mart_chargeback_rate_by_industry_month', 'chargeback_rate', 'not_null', 'error', count(*)
    FROM mart_chargeback_rate_by_industry_month WHERE chargeback_rate IS NULL
    UNION ALL
    SELECT 'mart_chargeback_rate_by_industry_month', 'chargeback_rate', 'chargeback_ramp', 'error', count(*)
    FROM check_chargeback_ramp WHERE NOT passed
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
