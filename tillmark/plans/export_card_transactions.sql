SELECT DISTINCT * FROM stg_card_transactions
