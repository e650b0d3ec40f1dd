SELECT DISTINCT * FROM stg_card_transactions WHERE transaction_type = 'sale' AND outcome = 'approved'
