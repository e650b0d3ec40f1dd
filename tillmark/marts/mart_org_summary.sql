WITH billed AS (
    SELECT DISTINCT ON (org_id) org_id, mrr_usd, arr_usd, is_migrated AS is_migrated_plan, is_grandfathered
    FROM stg_subscriptions
    WHERE status IN ('active', 'past_due')
    ORDER BY started_at DESC NULLS LAST, subscription_id DESC
), scored AS (
    SELECT DISTINCT ON (org_id) * EXCLUDE (
        health_score_id, login_count_7d, support_ticket_count_30d, nps_latest,
        days_since_last_payment, days_since_last_login, is_red_band
    ) RENAME (score_date AS health_score_date)
    FROM stg_customer_health_scores
    ORDER BY score_date DESC NULLS LAST, health_score_id DESC
)
SELECT
    org.* EXCLUDE (
        partner_id, current_plan_id, industry_id, country_id, signup_campaign_id,
        internal_notes, deleted_at, is_customer_org
    ),
    date_trunc('month', org_created_at)::DATE AS org_created_month,
    tier AS plan_tier, base_price_usd AS plan_base_price_usd, included_payments_count,
    partnerships.name AS partner_name, partner_short_code, partnership_type,
    industries.name AS industry_name, sector AS industry_sector,
    typical_chargeback_rate AS industry_typical_cb_rate,
    billed.* EXCLUDE (org_id) REPLACE (ifnull(mrr_usd, 0) AS mrr_usd, ifnull(arr_usd, 0) AS arr_usd),
    scored.* EXCLUDE (org_id)
FROM stg_organizations AS org
LEFT JOIN billed USING (org_id)
LEFT JOIN scored USING (org_id)
LEFT JOIN plans ON plans.id = current_plan_id
LEFT JOIN partnerships ON partnerships.id = partner_id
LEFT JOIN industries ON industries.id = industry_id
WHERE is_customer_org
