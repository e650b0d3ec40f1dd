WITH spans AS (
    SELECT priority, created_at::DATE AS opened_on, coalesce(resolved_at, closed_at)::DATE AS closed_on,
        if(closed_on < opened_on, opened_on, ifnull(closed_on, DATE 'infinity')) AS ended_on
    FROM stg_support_tickets
    WHERE created_at < TIMESTAMP '2026-06-30'
), every_day AS (
    SELECT *, unnest(generate_series(
        (SELECT min(opened_on) FROM spans), DATE '2026-06-29', INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM spans
)
SELECT priority, date_day,
    count(*) FILTER (opened_on = date_day) AS opened,
    count(*) FILTER (ended_on = date_day) AS ended,
    count(*) FILTER (opened_on <= date_day AND ended_on > date_day) AS backlog,
    count(*) FILTER (opened_on <= date_day - 7 AND ended_on > date_day) AS aged_backlog
FROM every_day
GROUP BY ALL
