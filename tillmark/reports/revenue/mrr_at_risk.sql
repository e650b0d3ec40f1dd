SELECT org_id, plan_tier, mrr_usd, churn_risk_score,
    concat_ws(',', if(is_sleeping, 'sleeping', NULL), if(is_high_churn_risk, 'high_churn_risk', NULL),
        if(shows_login_decline, 'login_decline', NULL)) AS reasons,
    mrr_usd * churn_risk_score AS expected_loss_usd,
    (SELECT max(initiated_at) FROM current_payments AS own
        WHERE own.org_id = org.org_id AND status = 'completed') AS last_payment_at,
    (SELECT count(*) FROM support_tickets
        WHERE organization_id = org.org_id AND ifnull(status, '') NOT IN ('resolved', 'closed')) AS open_tickets
FROM mart_org_summary AS org
WHERE account_status IN ('active', 'past_due') AND mrr_usd > 0
    AND (is_sleeping OR is_high_churn_risk OR shows_login_decline)
