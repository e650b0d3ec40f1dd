WITH ids (table_name, column_name, held) AS (
    SELECT 'stg_organizations', 'org_id', list(org_id) FROM stg_organizations
    UNION ALL SELECT 'stg_payments', 'payment_id', list(payment_id) FROM stg_payments
    UNION ALL SELECT 'stg_card_transactions', 'card_transaction_id', list(card_transaction_id)
    FROM stg_card_transactions
    UNION ALL SELECT 'stg_chargebacks', 'chargeback_id', list(chargeback_id) FROM stg_chargebacks
    UNION ALL SELECT 'stg_subscriptions', 'subscription_id', list(subscription_id) FROM stg_subscriptions
    UNION ALL SELECT 'stg_customer_health_scores', 'health_score_id', list(health_score_id)
    FROM stg_customer_health_scores
    UNION ALL SELECT 'stg_kyc_check_steps', 'step_id', list(step_id) FROM stg_kyc_check_steps
    UNION ALL SELECT 'stg_sanctions_screenings', 'screening_id', list(screening_id)
    FROM stg_sanctions_screenings
    UNION ALL SELECT 'stg_support_tickets', 'ticket_id', list(ticket_id) FROM stg_support_tickets
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', list(campaign_id) FROM stg_marketing_campaigns
), required (table_name, column_name, failures) AS (
    SELECT table_name, column_name, (SELECT count(*) - count(id) FROM unnest(held) AS each (id)) FROM ids
    UNION ALL SELECT 'stg_payments', 'amount_usd', count(*) - count(amount_usd) FROM stg_payments
    UNION ALL SELECT 'stg_subscriptions', 'mrr_usd', count(*) - count(mrr_usd) FROM stg_subscriptions
    UNION ALL SELECT 'stg_customer_health_scores', 'health_score', count(*) - count(health_score)
    FROM stg_customer_health_scores
    UNION ALL SELECT 'stg_customer_health_scores', 'churn_risk_score', count(*) - count(churn_risk_score)
    FROM stg_customer_health_scores
), domains (table_name, column_name, seen, expected) AS (
    SELECT 'stg_organizations', 'account_status', list(DISTINCT account_status),
        ['active', 'past_due', 'suspended', 'churned', 'trial', 'trial_expired', 'kyc_stalled']
    FROM stg_organizations
    UNION ALL SELECT 'stg_payments', 'direction', list(DISTINCT direction), ['outbound', 'inbound']
    FROM stg_payments
    UNION ALL SELECT 'stg_card_transactions', 'transaction_type', list(DISTINCT transaction_type),
        ['sale', 'refund', 'void', 'auth', 'capture'] FROM stg_card_transactions
    UNION ALL SELECT 'stg_subscriptions', 'status', list(DISTINCT status),
        ['trialing', 'active', 'past_due', 'paused', 'canceled'] FROM stg_subscriptions
    UNION ALL SELECT 'stg_chargebacks', 'reason_category', list(DISTINCT reason_category),
        ['fraud', 'consumer_dispute', 'authorization', 'processing_error'] FROM stg_chargebacks
    UNION ALL SELECT 'stg_kyc_check_steps', 'step_name', list(DISTINCT step_name),
        ['personal_details', 'company_details', 'legal_details', 'industry'] FROM stg_kyc_check_steps
    UNION ALL SELECT 'stg_kyc_check_steps', 'status', list(DISTINCT status), ['passed', 'failed']
    FROM stg_kyc_check_steps
    UNION ALL SELECT 'stg_support_tickets', 'sentiment', list(DISTINCT sentiment),
        ['positive', 'neutral', 'negative'] FROM stg_support_tickets
    UNION ALL SELECT 'stg_support_tickets', 'priority', list(DISTINCT priority),
        ['low', 'medium', 'high', 'urgent'] FROM stg_support_tickets
    UNION ALL SELECT 'stg_sanctions_screenings', 'outcome', list(DISTINCT outcome),
        ['clear', 'potential_match', 'confirmed_match'] FROM stg_sanctions_screenings
    UNION ALL SELECT 'stg_customer_health_scores', 'health_band', list(DISTINCT health_band),
        ['green', 'yellow', 'red'] FROM stg_customer_health_scores
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_type', list(DISTINCT campaign_type),
        ['paid_search', 'paid_social', 'referral', 'partner', 'outbound', 'content']
    FROM stg_marketing_campaigns
)
SELECT *, 'error' AS severity, if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT *, 'not_null' AS check_name FROM required
    UNION ALL
    SELECT table_name, column_name,
        (SELECT count(*) FROM (SELECT id FROM unnest(held) AS each (id) GROUP BY id HAVING count(id) > 1)),
        'unique'
    FROM ids
    UNION ALL
    SELECT table_name, column_name,
        (SELECT count(value) FROM unnest(seen) AS each (value) WHERE NOT list_contains(expected, value)),
        'accepted_values'
    FROM domains
)
