WITH kept AS (
    SELECT org_id, amount_usd,
        date_trunc('month', min(completed_at) OVER (PARTITION BY org_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, completed_at) AS months_since
    FROM current_payments
    WHERE direction = 'outbound' AND status = 'completed' AND org_id IS NOT NULL
        AND completed_at < TIMESTAMP '2026-07-01'
), triangle AS (
    SELECT cohort_month, count(DISTINCT org_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-06-01'))) AS months_since
    FROM kept
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT org_id) AS active_orgs,
    total(amount_usd) AS volume_usd, active_orgs / cohort_size AS retention
FROM triangle LEFT JOIN kept USING (cohort_month, months_since)
GROUP BY 1, 2, 3
