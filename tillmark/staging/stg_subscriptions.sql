SELECT *,
    status = 'active' AS is_active,
    status = 'canceled' AS is_canceled,
    regexp_matches(custom_pricing_json, '"unlimited.usage": true', 's') AS is_grandfathered,
    date_trunc('month', started_at)::DATE AS started_month
FROM (
    SELECT * REPLACE (
        read_bigint(upgraded_from_subscription_id) AS upgraded_from_subscription_id,
        read_timestamp(started_at) AS started_at,
        read_timestamp(canceled_at) AS canceled_at,
        read_timestamp(converted_to_paid_at) AS converted_to_paid_at,
        read_timestamp(trial_started_at) AS trial_started_at,
        read_timestamp(trial_ended_at) AS trial_ended_at
    ) RENAME (id AS subscription_id, organization_id AS org_id),
    subscriptions.upgraded_from_subscription_id IS NOT NULL AS is_migrated
    FROM subscriptions
)
