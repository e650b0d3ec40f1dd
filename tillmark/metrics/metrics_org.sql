SELECT org_created_month AS metric_time, plan_tier, health_band,
    count(*) AS org_count,
    sum(exact(mrr_usd))::DOUBLE AS total_mrr,
    sum(exact(arr_usd))::DOUBLE AS total_arr,
    mean(mrr_usd) AS avg_mrr_per_org,
    mean(health_score) AS avg_health_score,
    mean(churn_risk_score) AS avg_churn_risk
FROM mart_org_summary
WHERE NOT is_churned
GROUP BY ALL
