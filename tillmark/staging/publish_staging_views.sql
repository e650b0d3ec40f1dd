SELECT 'stg_organizations' AS view_name, 27::BIGINT AS column_count, count(*) AS row_count FROM organizations
UNION ALL SELECT 'stg_payments', 33, count(*) FROM payments
UNION ALL SELECT 'stg_card_transactions', 35, count(*) FROM card_transactions
UNION ALL SELECT 'stg_chargebacks', 21, count(*) FROM chargebacks
UNION ALL SELECT 'stg_subscriptions', 22, count(*) FROM subscriptions
UNION ALL SELECT 'stg_customer_health_scores', 19, count(*) FROM customer_health_scores
UNION ALL SELECT 'stg_kyc_check_steps', 14, count(*) FROM kyc_kyb_check_steps
UNION ALL SELECT 'stg_sanctions_screenings', 20, count(*) FROM sanctions_screenings
UNION ALL SELECT 'stg_support_tickets', 29, count(*) FROM support_tickets
UNION ALL SELECT 'stg_marketing_campaigns', 18, count(*) FROM marketing_campaigns
