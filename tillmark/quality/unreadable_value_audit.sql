WITH samples (table_name, raw_columns) AS (
    SELECT 'organizations', MAP {
        'activated_at': list(activated_at), 'trial_ended_at': list(trial_ended_at),
        'churned_at': list(churned_at), 'deleted_at': list(deleted_at)
    } FROM organizations
    UNION ALL SELECT 'card_transactions', MAP {
        'payment_id': list(payment_id), 'invoice_id': list(invoice_id),
        'counterparty_id': list(counterparty_id), 'parent_transaction_id': list(parent_transaction_id),
        'created_at': list(created_at), 'settled_at': list(settled_at)
    } FROM card_transactions
    UNION ALL SELECT 'chargebacks', MAP {
        'counterparty_id': list(counterparty_id), 'dispute_case_id': list(dispute_case_id),
        'received_at': list(received_at), 'respond_by': list(respond_by),
        'responded_at': list(responded_at), 'resolved_at': list(resolved_at)
    } FROM chargebacks
    UNION ALL SELECT 'payments', MAP {
        'processor_id': list(processor_id), 'created_by_user_id': list(created_by_user_id),
        'approved_by_user_id': list(approved_by_user_id),
        'sanctions_screening_id': list(sanctions_screening_id),
        'third_party_fee_amount': list(third_party_fee_amount), 'completed_at': list(completed_at),
        'failed_at': list(failed_at), 'scheduled_for': list(scheduled_for)
    } FROM payments
    UNION ALL SELECT 'subscriptions', MAP {
        'upgraded_from_subscription_id': list(upgraded_from_subscription_id), 'started_at': list(started_at),
        'canceled_at': list(canceled_at), 'converted_to_paid_at': list(converted_to_paid_at),
        'trial_started_at': list(trial_started_at), 'trial_ended_at': list(trial_ended_at)
    } FROM subscriptions
    UNION ALL SELECT 'customer_health_scores', MAP {'score_date': list(score_date)}
    FROM customer_health_scores
    UNION ALL SELECT 'kyc_kyb_check_steps', MAP {
        'user_id': list(user_id), 'started_at': list(started_at), 'completed_at': list(completed_at)
    } FROM kyc_kyb_check_steps
    UNION ALL SELECT 'sanctions_screenings', MAP {
        'target_id': list(target_id), 'reviewer_user_id': list(reviewer_user_id),
        'screened_at': list(screened_at), 'reviewed_at': list(reviewed_at)
    } FROM sanctions_screenings
    UNION ALL SELECT 'support_tickets', MAP {
        'created_by_user_id': list(created_by_user_id), 'assigned_user_id': list(assigned_user_id),
        'linked_release_id': list(linked_release_id), 'csat_score': list(csat_score),
        'created_at': list(created_at), 'first_response_at': list(first_response_at),
        'resolved_at': list(resolved_at), 'closed_at': list(closed_at)
    } FROM support_tickets
    UNION ALL SELECT 'marketing_campaigns', MAP {
        'budget_usd': list(budget_usd), 'spend_usd': list(spend_usd), 'activated_count': list(activated_count),
        'churned_within_90d_count': list(churned_within_90d_count), 'cac_usd': list(cac_usd),
        'started_at': list(started_at), 'ended_at': list(ended_at)
    } FROM marketing_campaigns
    UNION ALL SELECT 'org_records', MAP {'created_at': list(created_at)} FROM org_records
), text_columns AS (
    SELECT *, CASE
        WHEN suffix(column_name, '_id') OR suffix(column_name, '_count') THEN 'bigint'
        WHEN regexp_matches(column_name, '_(usd|amount|score)$') THEN 'double'
        WHEN table_name IN ('marketing_campaigns', 'customer_health_scores') THEN 'date'
        ELSE 'timestamp'
    END AS target_type
    FROM (
        SELECT table_name, unnest(map_keys(raw_columns)) AS column_name, unnest(map_values(raw_columns)) AS held
        FROM samples
    )
), readings AS (
    SELECT table_name, column_name, raw, count(*) AS n, CASE
        WHEN raw IS NULL THEN 'null'
        WHEN regexp_full_match(raw, ' *') THEN 'blank'
        WHEN target_type = 'bigint' AND read_bigint(raw) IS NOT NULL THEN 'readable'
        WHEN target_type = 'double' AND read_double(raw) IS NOT NULL THEN 'readable'
        WHEN target_type = 'date' AND read_date(raw) IS NOT NULL THEN 'readable'
        WHEN target_type = 'timestamp' AND read_timestamp(raw) IS NOT NULL THEN 'readable'
        ELSE 'unreadable'
    END AS reading
    FROM (SELECT * EXCLUDE (held), unnest(held) AS raw FROM text_columns)
    GROUP BY ALL
)
SELECT table_name, column_name, target_type,
    ifnull(sum(n) FILTER (reading = 'null'), 0)::BIGINT AS null_count,
    ifnull(sum(n) FILTER (reading = 'blank'), 0)::BIGINT AS blank_count,
    ifnull(sum(n) FILTER (reading = 'readable'), 0)::BIGINT AS readable_count,
    ifnull(sum(n) FILTER (reading = 'unreadable'), 0)::BIGINT AS unreadable_count,
    first(raw ORDER BY n DESC, raw) FILTER (reading = 'unreadable') AS top_unreadable
FROM (SELECT * EXCLUDE (held) FROM text_columns) LEFT JOIN readings USING (table_name, column_name)
GROUP BY ALL
