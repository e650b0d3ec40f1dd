SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id,
    org_id, counterparty_id, currency_code, amount,
    date_sub('second', lag(initiated_at) OVER alike, initiated_at) AS seconds_apart
FROM current_payments
WHERE direction = 'outbound' AND status IN ('scheduled', 'initiated', 'processing', 'completed') AND amount > 0
    AND org_id IS NOT NULL AND counterparty_id IS NOT NULL
    AND currency_code IS NOT NULL AND initiated_at IS NOT NULL
WINDOW alike AS (PARTITION BY org_id, counterparty_id, currency_code, amount ORDER BY initiated_at, payment_id)
QUALIFY initiated_at <= lag(initiated_at) OVER alike + INTERVAL 24 HOUR
