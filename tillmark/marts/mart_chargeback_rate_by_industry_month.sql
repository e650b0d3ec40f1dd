WITH sold AS (
    SELECT industry_id, txn_month, count(*) AS approved_sale_count,
        sum(exact(amount_usd))::DOUBLE AS sale_volume_usd
    FROM stg_card_transactions JOIN stg_organizations USING (org_id)
    WHERE transaction_type = 'sale' AND outcome = 'approved'
    GROUP BY ALL
)
SELECT md5(key_part(name) || '-' || key_part(txn_month)) AS industry_month_key,
    sold.* EXCLUDE (industry_id), disputed.*,
    name AS industry_name, sector, typical_chargeback_rate AS industry_baseline_cb_rate,
    round((chargeback_count / approved_sale_count)::DECIMAL(28, 13), 6)::DOUBLE AS chargeback_rate,
    round((chargeback_count / approved_sale_count - typical_chargeback_rate)::DECIMAL(28, 13), 6)::DOUBLE
        AS cb_rate_vs_baseline,
    name = 'Subscription Box / DTC Recurring' AS is_subscription_box
FROM sold JOIN industries ON id = industry_id,
LATERAL (
    SELECT count(*) AS chargeback_count,
        total(dispute_amount) AS disputed_amount_usd,
        total(lost_amount) AS lost_amount_usd
    FROM stg_chargebacks JOIN stg_organizations AS org USING (org_id)
    WHERE org.industry_id = sold.industry_id AND received_month = sold.txn_month
) AS disputed
