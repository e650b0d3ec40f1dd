WITH once_completed AS (
    SELECT delivery_method_id, date_trunc('quarter', initiated_at)::DATE AS initiated_quarter,
        status IN ('returned', 'refunded') AS reversed,
        if(reversed, amount_usd, NULL) AS amount_reversed,
        if(reversed, date_sub('day', completed_load, loaded_at), NULL) AS days
    FROM current_payments
    JOIN (SELECT id, min(loaded_at) AS completed_load FROM payments WHERE status = 'completed' GROUP BY id)
        ON id = payment_id
)
SELECT delivery_method_id, initiated_quarter, count(*) AS completed_count,
    count(*) FILTER (reversed) AS reversed_count, reversed_count / completed_count AS reversal_rate,
    total(amount_reversed) AS reversed_usd, mean(days) AS avg_days_to_reversal
FROM once_completed
GROUP BY 1, 2
