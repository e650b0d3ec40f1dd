WITH selected AS (
    SELECT *, model IN ('stg_subscriptions', 'stg_support_tickets') AS changed
    FROM model_outcomes
    WHERE changed OR list_has_any(upstream, ['stg_subscriptions', 'stg_support_tickets'])
), built AS (
    SELECT * FROM selected
    WHERE NOT EXISTS (
        SELECT 1 FROM selected AS input
        WHERE input.status = 'error' AND list_contains(selected.upstream, input.model)
    )
)
SELECT model, changed, ifnull(built.status, 'skipped') AS status, built.row_count, built.failed_checks
FROM selected LEFT JOIN built USING (model, changed)
