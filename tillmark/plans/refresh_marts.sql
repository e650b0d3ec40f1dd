SELECT 'mart_org_summary' AS model, count(*) AS row_count,
    count(DISTINCT [org_created_month]) AS partition_count, sum(exact(mrr_usd))::DOUBLE AS control_total
FROM mart_org_summary
UNION ALL SELECT 'mart_campaign_cohort_churn', count(*), 0, sum(attributed_orgs)::DOUBLE
FROM mart_campaign_cohort_churn
UNION ALL SELECT 'mart_activation_funnel', count(*), 0, sum(legal_details_attempts)::DOUBLE
FROM mart_activation_funnel
UNION ALL SELECT 'mart_card_interchange_by_processor_month', count(*), count(DISTINCT [txn_month]),
    sum(exact(volume_usd))::DOUBLE
FROM mart_card_interchange_by_processor_month
UNION ALL SELECT 'mart_chargeback_rate_by_industry_month', count(*), count(DISTINCT [txn_month]),
    sum(chargeback_count)::DOUBLE
FROM mart_chargeback_rate_by_industry_month
UNION ALL SELECT 'mart_support_tickets_by_feature_week', count(*), count(DISTINCT [ticket_week]),
    sum(ticket_count)::DOUBLE
FROM mart_support_tickets_by_feature_week
UNION ALL SELECT 'time_spine', count(*), 0, NULL FROM time_spine
