WITH quarters AS (
    SELECT date_trunc('quarter', txn_month)::DATE AS txn_quarter, processor_name,
        units(volume_usd) AS volume, units(total_interchange_usd) AS cost
    FROM mart_card_interchange_by_processor_month
    WHERE txn_month IS NOT NULL
    GROUP BY 1, 2
    HAVING volume > 0
), market AS (
    SELECT txn_quarter, sum(volume) AS volume, sum(cost) / sum(volume) * 10000 AS rate FROM quarters GROUP BY 1
), pairs AS (
    SELECT ifnull(new.txn_quarter, (old.txn_quarter + INTERVAL 3 MONTH)::DATE) AS txn_quarter,
        ifnull(new.processor_name, old.processor_name) AS processor_name,
        ifnull(new.volume, 0) AS new_volume, ifnull(old.volume, 0) AS old_volume,
        new.cost / new.volume * 10000 AS rate_bps,
        ifnull(old.cost / old.volume * 10000, rate_bps) AS old_rate,
        ifnull(rate_bps, old_rate) AS new_rate
    FROM quarters AS new
    FULL JOIN quarters AS old ON old.txn_quarter + INTERVAL 3 MONTH = new.txn_quarter
        AND old.processor_name IS NOT DISTINCT FROM new.processor_name
)
SELECT pairs.txn_quarter, processor_name, new_volume / 1e6 AS volume_usd,
    new_volume / new.volume AS volume_share, rate_bps, new.rate AS pooled_rate_bps,
    (volume_share - old_volume / old.volume) * ((new_rate + old_rate - new.rate - old.rate) / 2) AS mix_effect_bps,
    (new_rate - old_rate) * (volume_share + old_volume / old.volume) / 2 AS rate_effect_bps
FROM pairs
JOIN market AS new ON new.txn_quarter = pairs.txn_quarter
JOIN market AS old ON old.txn_quarter + INTERVAL 3 MONTH = pairs.txn_quarter
