SELECT *,
    transaction_type = 'sale' AS is_sale,
    outcome = 'approved' AS is_approved,
    outcome = 'declined' AS is_declined,
    transaction_type = 'refund' AS is_refund,
    month(created_at) >= 11 AS is_q4,
    created_at::DATE AS txn_date,
    date_trunc('month', created_at)::DATE AS txn_month
FROM (
    SELECT * EXCLUDE (loaded_at) REPLACE (
        read_bigint(payment_id) AS payment_id,
        read_bigint(invoice_id) AS invoice_id,
        read_bigint(counterparty_id) AS counterparty_id,
        read_bigint(parent_transaction_id) AS parent_transaction_id,
        read_timestamp(created_at) AS created_at,
        read_timestamp(settled_at) AS settled_at
    ) RENAME (id AS card_transaction_id, organization_id AS org_id)
    FROM card_transactions
)
