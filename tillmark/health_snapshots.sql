SELECT * FROM stg_customer_health_scores
WHERE org_id IS NOT NULL AND score_date IS NOT NULL
QUALIFY health_score_id = max(health_score_id) OVER (PARTITION BY org_id, score_date)
