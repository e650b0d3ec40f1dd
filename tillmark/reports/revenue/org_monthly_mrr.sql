-- Every paying org's revenue in every month.
WITH paid AS (
    SELECT org_id, mrr_usd, started_month, date_trunc('month', canceled_at)::DATE AS canceled_month
    FROM stg_subscriptions
    WHERE org_id IS NOT NULL AND started_at IS NOT NULL AND mrr_usd > 0
        AND (status IS DISTINCT FROM 'canceled' OR canceled_at IS NOT NULL)
), spread AS (
    SELECT *, unnest(generate_series(
        (SELECT min(started_month) FROM paid), DATE '2026-06-01', INTERVAL 1 MONTH
    ))::DATE AS mrr_month
    FROM paid
)
SELECT org_id, mrr_month, round(ifnull(sum(exact(mrr_usd)) FILTER (
    started_month <= mrr_month AND (canceled_month IS NULL OR mrr_month < canceled_month)
), 0), 2) AS mrr
FROM spread
GROUP BY ALL
