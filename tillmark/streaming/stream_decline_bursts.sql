WITH declines AS (
    SELECT *, ifnull(created_at < lag(created_at) OVER in_order + INTERVAL 10 MINUTE, false) AS continues
    FROM (SELECT DISTINCT * FROM stg_card_transactions)
    WHERE is_sale AND is_declined AND org_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY org_id ORDER BY created_at)
)
SELECT org_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS decline_count,
    count(DISTINCT card_last4) AS distinct_cards, total(amount_usd) AS attempted_usd
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY org_id ORDER BY created_at) AS run
    FROM declines
)
GROUP BY org_id, run
HAVING count(*) >= 5
