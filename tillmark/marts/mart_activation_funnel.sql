WITH attempts AS (
    SELECT organization_id AS org_id,
        list(step_name) FILTER (passed) AS cleared,
        min(failure_reason) FILTER (is_legal_details_step AND failed) AS legal_details_failure_reason,
        count(*) FILTER (is_legal_details_step) AS legal_details_attempts
    FROM stg_kyc_check_steps JOIN kyc_kyb_checks ON id = check_id
    GROUP BY ALL
), progress AS (
    SELECT * EXCLUDE (cleared),
        ifnull('personal_details' IN cleared, false)::BIGINT AS passed_personal_details,
        ifnull('company_details' IN cleared, false)::BIGINT AS passed_company_details,
        ifnull('legal_details' IN cleared, false)::BIGINT AS passed_legal_details,
        ifnull('industry' IN cleared, false)::BIGINT AS passed_industry
    FROM attempts
), milestones AS (
    SELECT org.org_id, legal_name, account_status, signup_source, plan_tier, partner_short_code,
        is_bad_fit_campaign_org, org_created_at, activated_at, org_created_month AS cohort_month,
        (SELECT min(read_timestamp(created_at)) FROM payment_methods WHERE organization_id = org.org_id)
            AS first_pm_added_at,
        (SELECT min(initiated_at) FROM stg_payments AS sent WHERE sent.org_id = org.org_id AND is_outbound)
            AS first_payment_initiated_at,
        (SELECT min(completed_at) FROM stg_payments AS sent
            WHERE sent.org_id = org.org_id AND is_outbound AND is_completed) AS first_payment_completed_at
    FROM mart_org_summary AS org
    WHERE org_created_at < TIMESTAMP '2026-06-01'
)
SELECT *,
    legal_details_attempts >= 2 AS had_legal_details_retry,
    passed_legal_details::BOOLEAN AS reached_legal_details_pass,
    first_pm_added_at IS NOT NULL AS added_payment_method,
    first_payment_completed_at IS NOT NULL AS completed_first_payment,
    date_sub('day', org_created_at, activated_at) AS days_reg_to_activation,
    date_sub('day', org_created_at, first_pm_added_at) AS days_reg_to_first_pm,
    date_sub('day', org_created_at, first_payment_completed_at) AS days_reg_to_first_payment,
    date_sub('day', first_pm_added_at, first_payment_completed_at) AS days_pm_to_first_payment
FROM milestones LEFT JOIN progress USING (org_id)
