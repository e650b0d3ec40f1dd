WITH merchants AS (
    SELECT org_id, round(units(amount_usd) / 10000) AS cents
    FROM approved_sales WHERE org_id IS NOT NULL GROUP BY org_id HAVING cents > 0
)
SELECT org_id, cents / 100 AS volume_usd,
    row_number() OVER by_volume AS merchant_rank,
    sum(cents) OVER by_volume / sum(cents) OVER () AS cumulative_share,
    ceil(100 * merchant_rank / count(*) OVER ())::BIGINT AS top_percent
FROM merchants
WINDOW by_volume AS (ORDER BY cents DESC, org_id)
