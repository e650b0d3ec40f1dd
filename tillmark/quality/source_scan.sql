SELECT source_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT unnest([
        'organizations', 'card_transactions', 'chargebacks', 'payments', 'subscriptions',
        'customer_health_scores', 'kyc_kyb_check_steps', 'sanctions_screenings', 'support_tickets',
        'marketing_campaigns', 'plans', 'partnerships', 'industries', 'processors', 'mcc_codes',
        'campaign_attributions', 'kyc_kyb_checks', 'payment_methods', 'users', 'counterparties',
        'registry_counterparties', 'bills', 'invoices'
    ]) AS source_name
)
LEFT JOIN source_ids USING (source_name)
GROUP BY ALL
