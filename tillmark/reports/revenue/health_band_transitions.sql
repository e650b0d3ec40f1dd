WITH month_ends AS (
    SELECT *, date_trunc('month', score_date)::DATE AS score_month
    FROM health_snapshots
    QUALIFY score_date = max(score_date) OVER (PARTITION BY org_id, score_month)
), moves AS (
    SELECT later.score_month, earlier.health_band AS from_band, later.health_band AS to_band,
        later.health_score - earlier.health_score AS change
    FROM month_ends AS later
    JOIN month_ends AS earlier
        ON earlier.org_id = later.org_id AND earlier.score_month + INTERVAL 1 MONTH = later.score_month
)
SELECT score_month, from_band, to_band, count(*) AS transition_count, mean(change) AS avg_score_change,
    count(*) / sum(count(*)) OVER (PARTITION BY score_month, from_band) AS transition_share
FROM moves
GROUP BY 1, 2, 3
