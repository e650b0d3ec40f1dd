WITH spells AS (
    SELECT *, ifnull(mrr_usd, 0) AS mrr FROM stg_subscriptions LEFT JOIN plans ON plans.id = plan_id
)
SELECT date_trunc('quarter', later.started_at)::DATE AS started_quarter,
    earlier.tier AS from_tier, later.tier AS to_tier,
    count(*) AS migration_count,
    count(*) FILTER (later.mrr > earlier.mrr) AS upgrade_count,
    count(*) FILTER (later.mrr < earlier.mrr) AS downgrade_count,
    total(earlier.mrr) AS mrr_before_usd,
    total(later.mrr) AS mrr_after_usd
FROM spells AS later JOIN spells AS earlier ON earlier.subscription_id = later.upgraded_from_subscription_id
WHERE earlier.subscription_id <> later.subscription_id
GROUP BY ALL
