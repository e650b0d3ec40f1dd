SELECT txn_month AS metric_time, mcc_category,
    sum(txn_count)::BIGINT AS total_card_txn_count,
    sum(exact(volume_usd))::DOUBLE AS total_card_volume,
    sum(exact(total_interchange_usd))::DOUBLE AS total_interchange_cost,
    mean(avg_interchange_bps) AS avg_interchange_bps,
    mean(helios_volume_share) AS avg_helios_volume_share
FROM mart_card_interchange_by_processor_month
GROUP BY ALL
