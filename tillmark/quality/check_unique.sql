SELECT source_name AS table_name, id, count(*) AS n_records
FROM source_ids
WHERE source_name IN
    ('card_transactions', 'payments', 'chargebacks', 'kyc_kyb_check_steps', 'sanctions_screenings')
GROUP BY ALL
HAVING count(*) > 1
