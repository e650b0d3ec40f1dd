SELECT org_id, health_score_id, score_date, health_score, health_band, churn_risk_score,
    is_sleeping, is_high_churn_risk, shows_login_decline,
    count(*) OVER (PARTITION BY org_id) AS snapshots_seen
FROM stg_customer_health_scores
WHERE org_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY score_date DESC NULLS LAST, health_score_id DESC) = 1
