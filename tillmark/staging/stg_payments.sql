SELECT * EXCLUDE (loaded_at),
    status = 'completed' AS is_completed,
    status IN ('failed', 'returned') AS is_failed,
    direction = 'outbound' AS is_outbound,
    direction = 'inbound' AS is_inbound
FROM typed_payments
