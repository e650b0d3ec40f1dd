WITH merchants AS (
    SELECT industry_id, txn_month, org_id, display_name, count(*) AS sale_count,
        round(units(amount_usd) / 10000) AS cents
    FROM approved_sales JOIN stg_organizations USING (org_id)
    WHERE industry_id IS NOT NULL AND txn_month IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (cents), cents / 100 AS volume_usd,
    row_number() OVER (PARTITION BY industry_id, txn_month ORDER BY cents DESC, org_id) AS merchant_rank,
    cents / nullif(sum(cents) OVER (PARTITION BY industry_id, txn_month), 0) AS volume_share
FROM merchants
QUALIFY merchant_rank <= 5
