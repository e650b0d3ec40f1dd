WITH RECURSIVE descent AS (
    SELECT subscription_id, subscription_id AS root_subscription_id, 0::BIGINT AS depth,
        plan_id AS original_plan_id, mrr_usd AS original_mrr_usd, started_at AS original_started_at
    FROM stg_subscriptions ANTI JOIN subscriptions AS earlier
        ON earlier.id = stg_subscriptions.upgraded_from_subscription_id
    UNION ALL
    SELECT later.subscription_id, root_subscription_id, depth + 1,
        original_plan_id, original_mrr_usd, original_started_at
    FROM descent JOIN stg_subscriptions AS later ON later.upgraded_from_subscription_id = descent.subscription_id
)
SELECT subscription_id, org_id, descent.* EXCLUDE (subscription_id), depth IS NULL AS is_circular
FROM stg_subscriptions LEFT JOIN descent USING (subscription_id)
