SELECT payment.initiated_week, payment.direction, payment.delivery_method_id,
    count(*) AS payment_count,
    count(done.payment_id) AS completed_count,
    count(*) FILTER (payment.status IN ('failed', 'returned')) AS failed_count,
    failed_count / payment_count AS failure_rate,
    count(DISTINCT done.org_id) AS paying_orgs,
    total(done.amount_usd) AS volume_usd,
    total(done.gross_profit_usd) AS gross_profit_usd,
    mean(done.hours_to_complete) AS avg_hours_to_complete
FROM current_payments AS payment
LEFT JOIN current_payments AS done ON done.payment_id = payment.payment_id AND done.status = 'completed'
GROUP BY 1, 2, 3
