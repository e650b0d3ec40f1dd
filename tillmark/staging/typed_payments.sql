-- Every payment version, typed, with its load time.
SELECT *,
    platform_fee_amount - ifnull(third_party_fee_amount, 0) AS gross_profit_usd,
    date_sub('hour', initiated_at, completed_at) AS hours_to_complete,
    initiated_at::DATE AS initiated_date,
    initiated_at::DATE - dayofweek(initiated_at)::INTEGER AS initiated_week,
    date_trunc('month', initiated_at)::DATE AS initiated_month
FROM (
    SELECT * REPLACE (
        read_bigint(processor_id) AS processor_id,
        read_bigint(created_by_user_id) AS created_by_user_id,
        read_bigint(approved_by_user_id) AS approved_by_user_id,
        read_bigint(sanctions_screening_id) AS sanctions_screening_id,
        read_double(third_party_fee_amount) AS third_party_fee_amount,
        read_timestamp(completed_at) AS completed_at,
        read_timestamp(failed_at) AS failed_at,
        read_timestamp(scheduled_for) AS scheduled_for
    ) RENAME (id AS payment_id, organization_id AS org_id),
    payments.sanctions_screening_id IS NOT NULL AS was_sanctions_screened
    FROM payments
)
