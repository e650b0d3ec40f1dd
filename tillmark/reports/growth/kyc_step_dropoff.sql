WITH once AS (
    SELECT DISTINCT step.*, org_id, signup_source
    FROM stg_kyc_check_steps AS step
    JOIN kyc_kyb_checks ON id = check_id
    JOIN stg_organizations ON org_id = organization_id
    WHERE is_customer_org AND step_order IS NOT NULL
), attempts AS (
    SELECT *,
        row_number() OVER (PARTITION BY org_id, step_name ORDER BY started_at NULLS LAST, step_id) AS attempt,
        count(*) FILTER (failed) OVER (PARTITION BY signup_source, step_name, failure_reason) AS alike
    FROM once
)
SELECT signup_source, step_name, step_order,
    count(*) AS attempt_count,
    count(DISTINCT org_id) AS orgs_attempted,
    count(DISTINCT org_id) FILTER (passed) AS orgs_passed,
    count(*) FILTER (passed AND attempt = 1) AS orgs_passed_first_try,
    (orgs_attempted - orgs_passed) / orgs_attempted AS dropoff_rate,
    first(failure_reason ORDER BY alike DESC, failure_reason) FILTER (failed AND failure_reason IS NOT NULL)
        AS top_failure_reason
FROM attempts
GROUP BY 1, 2, 3
