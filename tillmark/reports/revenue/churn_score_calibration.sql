WITH bins AS (
    SELECT least(9, greatest(0, floor(exact(churn_risk_score) * 10)))::BIGINT AS score_bin,
        count(*) AS snapshot_count,
        count(*) FILTER (churned_at < score_date + INTERVAL 90 DAY) AS hit_count,
        mean(churn_risk_score) AS mean_score
    FROM health_snapshots JOIN stg_organizations USING (org_id)
    WHERE score_date <= DATE '2026-04-01' AND churn_risk_score IS NOT NULL
        AND ifnull(churned_at >= score_date, true)
    GROUP BY ALL
)
SELECT *, hit_count / snapshot_count AS hit_rate,
    sum(hit_count) OVER alerted / sum(snapshot_count) OVER alerted AS alert_precision,
    sum(hit_count) OVER alerted / nullif(sum(hit_count) OVER (), 0) AS alert_recall
FROM bins
WINDOW alerted AS (ORDER BY score_bin DESC)
