WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY score_date)
        - row_number() OVER (PARTITION BY org_id, health_band ORDER BY score_date) AS island
    FROM health_snapshots
), runs AS (
    SELECT org_id, health_band, min(score_date) AS valid_from, count(*) AS snapshots,
        min(health_score) AS min_health_score
    FROM numbered
    GROUP BY org_id, health_band, island
)
SELECT *, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current,
    lag(health_band) OVER history AS previous_band
FROM runs
WINDOW history AS (PARTITION BY org_id ORDER BY valid_from)
