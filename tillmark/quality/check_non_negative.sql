SELECT * FROM (
    SELECT 'payments' AS table_name, 'amount_usd' AS column_name, id, amount_usd AS bad_value FROM payments
    UNION ALL SELECT 'card_transactions', 'amount_usd', id, amount_usd FROM card_transactions
    UNION ALL SELECT 'chargebacks', 'dispute_amount', id, dispute_amount FROM chargebacks
    UNION ALL SELECT 'subscriptions', 'mrr_usd', id, mrr_usd FROM subscriptions
    UNION ALL SELECT 'support_tickets', 'time_to_resolution_seconds', id, time_to_resolution_seconds
    FROM support_tickets
)
WHERE bad_value < 0
