WITH RECURSIVE acts_for AS (
    SELECT DISTINCT user_id, organization_id AS org_id
    FROM stg_kyc_check_steps JOIN kyc_kyb_checks ON id = check_id
    WHERE organization_id IN (SELECT id FROM organizations)
), linked (org_id, other) AS (
    SELECT id, id FROM organizations
    UNION
    SELECT far.org_id, other
    FROM linked JOIN acts_for AS near USING (org_id) JOIN acts_for AS far USING (user_id)
    WHERE other < far.org_id
)
SELECT org_id, group_id, count(*) OVER same_group AS group_size,
    count(*) FILTER (account_status IN ('suspended', 'kyc_stalled')) OVER same_group AS flagged_orgs
FROM (SELECT org_id, min(other) AS group_id FROM linked GROUP BY org_id) JOIN organizations ON id = org_id
WINDOW same_group AS (PARTITION BY group_id)
