WITH touches AS (
    SELECT org_id, marketing_campaign_id AS campaign_id,
        row_number() OVER (PARTITION BY org_id ORDER BY touchpoint_at, marketing_campaign_id) AS place,
        count(*) OVER journey AS length,
        pow(0.5, date_sub('microsecond', touchpoint_at, max(touchpoint_at) OVER journey) / 86400000000 / 7)
            AS weight
    FROM (SELECT DISTINCT * FROM campaign_attributions)
    JOIN stg_organizations ON org_id = organization_id
    WHERE is_customer_org AND marketing_campaign_id IS NOT NULL AND touchpoint_at <= org_created_at
    WINDOW journey AS (PARTITION BY org_id)
)
SELECT campaign_id, count(*) AS touch_count, count(DISTINCT org_id) AS touched_orgs,
    count(*) FILTER (place = 1) AS first_touch_credit,
    count(*) FILTER (place = length) AS last_touch_credit,
    sum(1 / length) AS linear_credit,
    sum(share) AS time_decay_credit
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY org_id) AS share FROM touches)
GROUP BY campaign_id
