SELECT *,
    status = 'won' AS merchant_won,
    status IN ('lost', 'accepted') AS merchant_lost,
    lost_amount > 0 AS has_financial_loss,
    date_trunc('month', received_at)::DATE AS received_month
FROM (
    SELECT * EXCLUDE (loaded_at) REPLACE (
        read_bigint(counterparty_id) AS counterparty_id,
        read_bigint(dispute_case_id) AS dispute_case_id,
        read_timestamp(received_at) AS received_at,
        read_timestamp(respond_by) AS respond_by,
        read_timestamp(responded_at) AS responded_at,
        read_timestamp(resolved_at) AS resolved_at
    ) RENAME (id AS chargeback_id, organization_id AS org_id)
    FROM chargebacks
)
