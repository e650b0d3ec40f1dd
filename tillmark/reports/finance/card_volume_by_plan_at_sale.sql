WITH covered AS (
    SELECT DISTINCT ON (card_transaction_id) sale.*, spell.plan_id
    FROM approved_sales AS sale
    LEFT JOIN stg_subscriptions AS spell ON spell.org_id = sale.org_id
        AND spell.started_at <= sale.created_at
        AND ifnull(spell.canceled_at, TIMESTAMP 'infinity') > sale.created_at
    WHERE sale.created_at IS NOT NULL
    ORDER BY spell.started_at DESC, spell.subscription_id DESC
)
SELECT txn_month, tier AS plan_tier, count(*) AS sale_count, count(DISTINCT org_id) AS merchant_count,
    total(amount_usd) AS volume_usd, total(platform_fee_amount) AS fee_usd
FROM covered LEFT JOIN plans ON plans.id = plan_id
GROUP BY ALL
