WITH links (table_name, column_name, target, held) AS (
    SELECT 'card_transactions', 'organization_id', 'organizations', list(organization_id)
    FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'processor_id', 'processors', list(processor_id)
    FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'mcc_id', 'mcc_codes', list(mcc_id) FROM card_transactions
    UNION ALL SELECT 'chargebacks', 'organization_id', 'organizations', list(organization_id) FROM chargebacks
    UNION ALL SELECT 'chargebacks', 'card_transaction_id', 'card_transactions', list(card_transaction_id)
    FROM chargebacks
    UNION ALL SELECT 'payments', 'organization_id', 'organizations', list(organization_id) FROM payments
    UNION ALL SELECT 'subscriptions', 'organization_id', 'organizations', list(organization_id)
    FROM subscriptions
    UNION ALL SELECT 'customer_health_scores', 'organization_id', 'organizations', list(organization_id)
    FROM customer_health_scores
    UNION ALL SELECT 'support_tickets', 'organization_id', 'organizations', list(organization_id)
    FROM support_tickets
    UNION ALL SELECT 'kyc_kyb_check_steps', 'kyc_kyb_check_id', 'kyc_kyb_checks', list(kyc_kyb_check_id)
    FROM kyc_kyb_check_steps
    UNION ALL SELECT 'organizations', 'current_plan_id', 'plans', list(current_plan_id) FROM organizations
    UNION ALL SELECT 'organizations', 'partner_id', 'partnerships', list(partner_id) FROM organizations
    UNION ALL SELECT 'organizations', 'industry_id', 'industries', list(industry_id) FROM organizations
), orphans AS (
    SELECT table_name, column_name, count(value) AS orphan_count, count(DISTINCT value) AS orphan_values
    FROM (SELECT * EXCLUDE (held), unnest(held) AS value FROM links)
    ANTI JOIN source_ids ON source_name = target AND id = value
    GROUP BY ALL
)
SELECT table_name, column_name,
    ifnull(len(held), 0) AS row_count,
    ifnull(len(held) - list_count(held), 0) AS null_count,
    ifnull(orphan_count, 0) AS orphan_count,
    ifnull(orphan_values, 0) AS orphan_values
FROM links LEFT JOIN orphans USING (table_name, column_name)
