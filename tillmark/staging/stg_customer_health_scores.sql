SELECT * REPLACE (read_date(score_date) AS score_date) RENAME (id AS health_score_id, organization_id AS org_id),
    health_band = 'red' AS is_red_band,
    primary_risk_signal = 'sleeping' AS is_sleeping,
    churn_risk_score >= 0.7 AS is_high_churn_risk,
    (login_count_30d < 5 AND days_since_last_login > 14) AS shows_login_decline
FROM customer_health_scores
