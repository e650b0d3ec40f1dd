-- Every row of the five feeds, with the reason why it is set aside, or null if it is clean.
SELECT 'card_transactions' AS table_name, id, CASE
    WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
    WHEN transaction_type NOT IN ('sale', 'refund', 'void', 'auth', 'capture')
        OR outcome NOT IN ('approved', 'declined') THEN 'unexpected_value'
END AS reason
FROM main.card_transactions
UNION ALL SELECT 'payments', id, CASE
    WHEN row_number() OVER (PARTITION BY id, loaded_at) > 1 THEN 'repeat'
    WHEN loaded_at < max(loaded_at) OVER (PARTITION BY id) THEN 'superseded'
    WHEN amount_usd IS NULL THEN 'missing_amount'
    WHEN direction NOT IN ('outbound', 'inbound') THEN 'unexpected_value'
END
FROM main.payments
UNION ALL SELECT 'chargebacks', id, CASE
    WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
    WHEN reason_category NOT IN ('fraud', 'consumer_dispute', 'authorization', 'processing_error')
        THEN 'unexpected_value'
END
FROM main.chargebacks
UNION ALL SELECT 'kyc_kyb_check_steps', id, CASE
    WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
    WHEN step_name NOT IN ('personal_details', 'company_details', 'legal_details', 'industry')
        OR status NOT IN ('passed', 'failed') THEN 'unexpected_value'
END
FROM main.kyc_kyb_check_steps
UNION ALL SELECT 'sanctions_screenings', id, CASE
    WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
    WHEN outcome NOT IN ('clear', 'potential_match', 'confirmed_match') THEN 'unexpected_value'
END
FROM main.sanctions_screenings
