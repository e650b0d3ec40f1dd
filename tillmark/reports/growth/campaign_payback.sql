WITH credited AS (
    SELECT DISTINCT ON (organization_id) organization_id AS org_id, marketing_campaign_id AS campaign_id
    FROM campaign_attributions
    WHERE attribution_model = 'last_touch'
    ORDER BY touchpoint_at DESC NULLS LAST, marketing_campaign_id DESC NULLS LAST
), months AS (
    SELECT campaign_id, mrr_month, sum(mrr)::DOUBLE AS billed,
        (sum(sum(mrr)) OVER (PARTITION BY campaign_id ORDER BY mrr_month))::DOUBLE AS earned
    FROM org_monthly_mrr JOIN credited USING (org_id)
    GROUP BY campaign_id, mrr_month
)
SELECT campaign_id, campaign_name, started_at AS campaign_start_date, spend_usd,
    ifnull(max(billed) FILTER (mrr_month = DATE '2026-06-01'), 0) AS current_mrr_usd,
    total(billed) AS revenue_usd,
    min(mrr_month) FILTER (earned > 0 AND earned >= spend_usd) AS payback_month,
    date_diff('month', started_at, payback_month) AS months_to_payback,
    units(billed) / nullif(round(spend_usd * 1e6), 0) AS return_on_spend
FROM stg_marketing_campaigns LEFT JOIN months USING (campaign_id)
GROUP BY 1, 2, 3, 4
