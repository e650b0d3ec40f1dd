SELECT *,
    NOT starts_with(display_name, '[Internal]') AS is_customer_org,
    account_status = 'churned' AS is_churned,
    account_status = 'active' AS is_active,
    account_status = 'kyc_stalled' AS is_kyc_stalled,
    date_sub('day', org_created_at, coalesce(churned_at, TIMESTAMP '2026-06-30')) AS days_as_customer,
    signup_campaign_id = 310000017 AS is_bad_fit_campaign_org
FROM (
    SELECT * REPLACE (
        read_timestamp(activated_at) AS activated_at,
        read_timestamp(trial_ended_at) AS trial_ended_at,
        read_timestamp(churned_at) AS churned_at,
        read_timestamp(deleted_at) AS deleted_at
    ) RENAME (id AS org_id, created_at AS org_created_at)
    FROM organizations
)
