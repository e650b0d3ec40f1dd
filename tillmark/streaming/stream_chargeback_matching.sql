SELECT DISTINCT chargeback_id, card_transaction_id, dispute.org_id, reason_category, dispute_amount,
    received_at, processor_id, amount_usd, risk_score, created_at AS sold_at,
    date_sub('day', created_at, received_at) AS days_to_dispute
FROM stg_chargebacks AS dispute JOIN stg_card_transactions USING (card_transaction_id)
WHERE received_at BETWEEN created_at AND created_at + INTERVAL 120 DAY
