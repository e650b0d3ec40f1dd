WITH counted AS (
    SELECT *,
        (SELECT count(DISTINCT chargeback_id) FROM stg_chargebacks AS own WHERE own.org_id = day.org_id
            AND own.received_at::DATE BETWEEN received_date - 89 AND received_date) AS chargebacks_90d,
        (SELECT count(*) FROM approved_sales AS own WHERE own.org_id = day.org_id
            AND own.txn_date BETWEEN received_date - 89 AND received_date) AS sales_90d
    FROM (SELECT DISTINCT org_id, received_at::DATE AS received_date FROM stg_chargebacks) AS day
    WHERE org_id IS NOT NULL AND received_date IS NOT NULL
)
SELECT counted.*, chargebacks_90d / nullif(sales_90d, 0) AS rate_90d, typical_chargeback_rate AS baseline_rate,
    ifnull(chargebacks_90d >= 3 AND rate_90d > 2 * baseline_rate, false) AS is_flagged
FROM counted
LEFT JOIN stg_organizations USING (org_id)
LEFT JOIN industries ON industries.id = industry_id
