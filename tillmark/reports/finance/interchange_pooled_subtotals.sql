WITH quarterly AS (
    SELECT *, date_trunc('quarter', txn_month)::DATE AS txn_quarter,
        if(processor_name = 'Helios Acquiring', volume_usd, 0) AS focus_usd
    FROM mart_card_interchange_by_processor_month
)
SELECT grouping(txn_quarter, mcc_category, plan_tier) AS rolled_up, txn_quarter, mcc_category, plan_tier,
    sum(txn_count)::BIGINT AS txn_count,
    total(volume_usd) AS volume_usd,
    total(total_interchange_usd) AS total_interchange_usd,
    units(total_interchange_usd) / nullif(units(volume_usd), 0) AS pooled_interchange_rate,
    units(focus_usd) / nullif(units(volume_usd), 0) AS pooled_helios_share
FROM quarterly
GROUP BY CUBE (txn_quarter, mcc_category, plan_tier)
HAVING count(*) > 0
