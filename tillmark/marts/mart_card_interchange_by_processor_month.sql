WITH grouped AS (
    SELECT txn_month, processors.name AS processor_name, processor_type, category AS mcc_category,
        risk_band AS mcc_risk_band, tier AS plan_tier, partner_short_code,
        count(*) AS txn_count,
        sum(exact(amount_usd))::DOUBLE AS volume_usd,
        sum(exact(interchange_amount))::DOUBLE AS total_interchange_usd,
        round(avg(interchange_rate_bps)::DECIMAL(28, 10), 2)::DOUBLE AS avg_interchange_bps,
        round(avg(exact(risk_score))::DECIMAL(28, 12), 4)::DOUBLE AS avg_risk_score,
        round(avg(ifnull(is_declined, false)::INTEGER)::DECIMAL(28, 12), 4)::DOUBLE AS decline_rate
    FROM stg_card_transactions
    JOIN organizations ON organizations.id = org_id
    JOIN processors ON processors.id = processor_id
    LEFT JOIN mcc_codes ON mcc_codes.id = mcc_id
    LEFT JOIN plans ON plans.id = current_plan_id
    LEFT JOIN partnerships ON partnerships.id = partner_id
    WHERE transaction_type = 'sale'
    GROUP BY ALL
)
SELECT *,
    md5(concat_ws('-', key_part(txn_month), key_part(processor_name), key_part(mcc_category),
        key_part(plan_tier), key_part(partner_short_code))) AS processor_month_key,
    round((total_interchange_usd / nullif(volume_usd, 0))::DECIMAL(28, 13), 6)::DOUBLE
        AS effective_interchange_rate,
    CASE WHEN volume_usd <> 0 THEN (processor_name IS NOT DISTINCT FROM 'Helios Acquiring')::DOUBLE END
        AS helios_volume_share
FROM grouped
