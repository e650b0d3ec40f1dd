SELECT *,
    outcome = 'clear' AS is_clear,
    outcome = 'potential_match' AS is_false_positive,
    outcome = 'confirmed_match' AS is_true_positive,
    caused_payment_delay AS caused_delay,
    screening_list_version = 'v2026.03' AS is_problematic_list_version,
    date_trunc('month', screened_at)::DATE AS screened_month
FROM (
    SELECT * REPLACE (
        read_bigint(target_id) AS target_id,
        read_bigint(reviewer_user_id) AS reviewer_user_id,
        read_timestamp(screened_at) AS screened_at,
        read_timestamp(reviewed_at) AS reviewed_at
    ) RENAME (id AS screening_id, organization_id AS org_id)
    FROM sanctions_screenings
)
