SELECT *,
    min(loaded_at) OVER (PARTITION BY payment_id) AS first_loaded_at
FROM typed_payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
