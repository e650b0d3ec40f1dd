-- A model is skipped exactly when something upstream of it fails an error check.
WITH broken AS (
    SELECT table_name AS name FROM quality_report_sources WHERE status = 'error'
    UNION SELECT model FROM model_outcomes WHERE status = 'error'
), built AS (
    SELECT * FROM model_outcomes WHERE NOT EXISTS (SELECT 1 FROM broken WHERE list_contains(upstream, name))
)
SELECT model, layer, ifnull(built.status, 'skipped') AS status,
    built.row_count, built.failed_checks, built.control_total
FROM model_outcomes LEFT JOIN built USING (model, layer)
