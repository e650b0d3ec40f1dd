-- The id of every row of every source.
SELECT 'organizations' AS source_name, id FROM organizations
UNION ALL SELECT 'card_transactions', id FROM card_transactions
UNION ALL SELECT 'chargebacks', id FROM chargebacks
UNION ALL SELECT 'payments', id FROM payments
UNION ALL SELECT 'subscriptions', id FROM subscriptions
UNION ALL SELECT 'customer_health_scores', id FROM customer_health_scores
UNION ALL SELECT 'kyc_kyb_check_steps', id FROM kyc_kyb_check_steps
UNION ALL SELECT 'sanctions_screenings', id FROM sanctions_screenings
UNION ALL SELECT 'support_tickets', id FROM support_tickets
UNION ALL SELECT 'marketing_campaigns', id FROM marketing_campaigns
UNION ALL SELECT source_name, id FROM lookups
WHERE source_name IN ('plans', 'partnerships', 'industries', 'processors', 'mcc_codes')
UNION ALL SELECT source_name, id FROM org_records
WHERE source_name IN ('campaign_attributions', 'kyc_kyb_checks', 'payment_methods', 'users',
    'counterparties', 'registry_counterparties', 'bills', 'invoices')
