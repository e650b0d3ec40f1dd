SELECT payment_id, org_id, status, amount_usd, initiated_at, date_sub('hour', initiated_at, clock) AS hours_open
FROM (SELECT *, max(loaded_at) OVER () AS clock FROM current_payments)
WHERE status IN ('initiated', 'processing') AND initiated_at < clock - INTERVAL 120 HOUR
