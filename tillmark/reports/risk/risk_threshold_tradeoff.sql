WITH scored AS (
    SELECT floor(least(1, greatest(0, exact(risk_score))) * 20)::BIGINT AS step,
        named IS NOT NULL AS disputed,
        if(disputed, amount_usd, 0) AS saved,
        if(disputed, 0, ifnull(platform_fee_amount, 0) - ifnull(interchange_amount, 0)) AS lost
    FROM approved_sales
    LEFT JOIN (SELECT DISTINCT card_transaction_id AS named FROM chargebacks) ON named = card_transaction_id
    WHERE risk_score IS NOT NULL AND created_at + INTERVAL 120 DAY <= TIMESTAMP '2026-06-30'
)
SELECT cut / 20 AS threshold,
    count(*) AS declined_sales,
    declined_sales / (SELECT count(*) FROM scored) AS declined_share,
    count(*) FILTER (disputed) AS avoided_disputes,
    avoided_disputes / (SELECT nullif(count(*), 0) FROM scored WHERE disputed) AS avoided_share,
    total(saved) AS avoided_usd,
    total(lost) AS lost_margin_usd,
    (units(saved) - units(lost)) / 1e6 AS net_benefit_usd
FROM (SELECT DISTINCT step AS cut FROM scored) JOIN scored ON step >= cut
GROUP BY cut
