WITH observed AS (
    SELECT signup_campaign_id, days_as_customer, is_churned
    FROM stg_organizations
    WHERE is_customer_org AND days_as_customer >= 0 AND (
        account_status IN ('active', 'past_due', 'suspended') OR (is_churned AND churned_at IS NOT NULL)
    )
), losses AS (
    SELECT signup_campaign_id, days_as_customer AS tenure_day, count(*) AS churned
    FROM observed WHERE is_churned GROUP BY ALL
), exposed AS (
    SELECT *, (
        SELECT count(*) FROM observed
        WHERE observed.signup_campaign_id IS NOT DISTINCT FROM losses.signup_campaign_id
            AND days_as_customer >= tenure_day
    ) AS at_risk
    FROM losses
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY signup_campaign_id ORDER BY tenure_day) AS survival
FROM exposed
