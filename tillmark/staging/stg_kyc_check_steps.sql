SELECT * REPLACE (
        read_bigint(user_id) AS user_id,
        read_timestamp(started_at) AS started_at,
        read_timestamp(completed_at) AS completed_at
    ) RENAME (id AS step_id, kyc_kyb_check_id AS check_id),
    status = 'passed' AS passed,
    status = 'failed' AS failed,
    step_name = 'legal_details' AS is_legal_details_step,
    list_position(['personal_details', 'company_details', 'legal_details', 'industry'], step_name)::BIGINT
        AS step_order
FROM kyc_kyb_check_steps
