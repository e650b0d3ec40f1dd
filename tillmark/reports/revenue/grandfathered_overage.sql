SELECT org_id, usage_month, plan_tier, ifnull(is_grandfathered, false) AS is_grandfathered,
    included_payments_count, payment_count, payment_count - included_payments_count AS overage_count,
    mrr_usd, mrr_usd / payment_count AS mrr_per_payment_usd
FROM (
    SELECT org_id, initiated_month AS usage_month, count(*) AS payment_count
    FROM current_payments
    WHERE direction = 'outbound' AND status = 'completed' AND initiated_at IS NOT NULL
    GROUP BY ALL
)
JOIN mart_org_summary USING (org_id)
WHERE payment_count > included_payments_count
