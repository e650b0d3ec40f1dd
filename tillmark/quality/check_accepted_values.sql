SELECT *, count(*) AS n_records
FROM (
    SELECT 'organizations' AS table_name, 'account_status' AS column_name, account_status AS bad_value
    FROM organizations
    WHERE account_status NOT IN
        ('active', 'past_due', 'suspended', 'churned', 'trial', 'trial_expired', 'kyc_stalled')
    UNION ALL SELECT 'bills', 'status', status FROM bills
    WHERE status NOT IN ('received', 'pending_approval', 'pending', 'approved', 'scheduled',
        'paid', 'voided', 'disputed', 'canceled', 'rejected')
    UNION ALL SELECT 'invoices', 'status', status FROM invoices
    WHERE status NOT IN ('draft', 'sent', 'viewed', 'paid', 'overdue',
        'voided', 'write_off', 'partially_paid', 'canceled', 'uncollectible')
    UNION ALL SELECT 'payments', 'status', status FROM payments
    WHERE status NOT IN
        ('scheduled', 'initiated', 'processing', 'completed', 'failed', 'canceled', 'returned', 'refunded')
    UNION ALL SELECT 'payments', 'direction', direction FROM payments
    WHERE direction NOT IN ('outbound', 'inbound')
    UNION ALL SELECT 'card_transactions', 'transaction_type', transaction_type FROM card_transactions
    WHERE transaction_type NOT IN ('sale', 'refund', 'void', 'auth', 'capture')
    UNION ALL SELECT 'card_transactions', 'outcome', outcome FROM card_transactions
    WHERE outcome NOT IN ('approved', 'declined')
    UNION ALL SELECT 'sanctions_screenings', 'outcome', outcome FROM sanctions_screenings
    WHERE outcome NOT IN ('clear', 'potential_match', 'confirmed_match')
    UNION ALL SELECT 'subscriptions', 'status', status FROM subscriptions
    WHERE status NOT IN ('trialing', 'active', 'past_due', 'paused', 'canceled')
)
GROUP BY ALL
