SELECT (churned_at::DATE - score_date) // 7 AS weeks_before,
    count(*) AS snapshot_count, count(DISTINCT org_id) AS org_count,
    mean(login_count_7d) AS avg_logins_7d,
    mean(login_count_30d) AS avg_logins_30d,
    mean(health_score) AS avg_health_score,
    count(*) FILTER (shows_login_decline) / count(*) AS login_decline_share,
    count(*) FILTER (is_high_churn_risk) / count(*) AS high_risk_share
FROM health_snapshots JOIN stg_organizations USING (org_id)
WHERE account_status = 'churned' AND score_date <= churned_at::DATE
GROUP BY ALL
