WITH compared AS (
    SELECT *, lag(mrr, 12) OVER (PARTITION BY org_id ORDER BY mrr_month) AS was, least(mrr, was) AS kept
    FROM org_monthly_mrr
)
SELECT mrr_month, total(was) AS base_usd, total(mrr) AS net_retained_usd, total(kept) AS gross_retained_usd,
    units(mrr) / units(was) AS net_retention, units(kept) / units(was) AS gross_retention
FROM compared
WHERE was > 0
GROUP BY mrr_month
