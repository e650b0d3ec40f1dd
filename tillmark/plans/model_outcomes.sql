-- Each model as it would turn out if nothing blocked it, with everything that lies upstream of it.
WITH RECURSIVE lineage (model, inputs) AS (
    VALUES
    ('stg_organizations', ['organizations']),
    ('stg_payments', ['payments']),
    ('stg_card_transactions', ['card_transactions']),
    ('stg_chargebacks', ['chargebacks']),
    ('stg_subscriptions', ['subscriptions']),
    ('stg_customer_health_scores', ['customer_health_scores']),
    ('stg_kyc_check_steps', ['kyc_kyb_check_steps']),
    ('stg_sanctions_screenings', ['sanctions_screenings']),
    ('stg_support_tickets', ['support_tickets']),
    ('stg_marketing_campaigns', ['marketing_campaigns']),
    ('mart_org_summary', ['stg_organizations', 'stg_subscriptions', 'stg_customer_health_scores']),
    ('mart_campaign_cohort_churn', ['stg_marketing_campaigns', 'mart_org_summary']),
    ('mart_activation_funnel', ['mart_org_summary', 'stg_kyc_check_steps', 'stg_payments']),
    ('mart_card_interchange_by_processor_month', ['stg_card_transactions', 'organizations']),
    ('mart_chargeback_rate_by_industry_month', ['stg_card_transactions', 'stg_chargebacks', 'organizations']),
    ('mart_support_tickets_by_feature_week', ['stg_support_tickets']),
    ('time_spine', [])
), ancestors (model, ancestor) AS (
    SELECT model, unnest(inputs) FROM lineage
    UNION SELECT ancestors.model, unnest(inputs) FROM ancestors JOIN lineage ON lineage.model = ancestor
), failed AS (
    SELECT table_name, status FROM quality_report_staging WHERE status <> 'pass'
    UNION ALL SELECT table_name, status FROM quality_report_marts WHERE status <> 'pass'
)
SELECT model,
    if(starts_with(model, 'stg_'), 'staging', 'mart') AS layer,
    (SELECT list(ancestor) FROM ancestors WHERE ancestors.model = lineage.model) AS upstream,
    (SELECT ifnull(min(status), 'pass') FROM failed WHERE table_name = lineage.model) AS status,
    (SELECT count(*) FROM failed WHERE table_name = lineage.model) AS failed_checks,
    ifnull(row_count, (SELECT count(*) FROM source_ids WHERE source_name = inputs[1])) AS row_count,
    control_total
FROM lineage LEFT JOIN refresh_marts USING (model)
