WITH fates AS (
    SELECT received_month, dispute_amount, CASE
        WHEN org.id IS NULL THEN 'unknown_org'
        WHEN industries.id IS NULL THEN 'unknown_industry'
        WHEN received_month IS NULL THEN 'no_date'
        WHEN NOT EXISTS (
            SELECT 1 FROM approved_sales JOIN stg_organizations AS seller USING (org_id)
            WHERE seller.industry_id = org.industry_id AND txn_month = dispute.received_month
        ) THEN 'no_sales'
        ELSE 'counted'
    END AS fate
    FROM stg_chargebacks AS dispute
    LEFT JOIN organizations AS org ON org.id = dispute.org_id
    LEFT JOIN industries ON industries.id = org.industry_id
)
SELECT received_month, fate, count(*) AS chargeback_count, total(dispute_amount) AS disputed_amount
FROM fates
GROUP BY ALL
