WITH weeks AS (
    SELECT org_id, time_bucket(INTERVAL 7 DAY, greatest(due_on, DATE '2026-06-30'), DATE '2026-06-30') AS week_start,
        ifnull(sum(balance * rate) FILTER (side = 'receivable'), 0) AS incoming_usd,
        ifnull(sum(balance * rate) FILTER (side = 'payable'), 0) AS outgoing_usd,
        count(*) - count(rate) AS unconverted_count
    FROM owing_documents WHERE due_on < DATE '2026-09-29' GROUP BY ALL
)
SELECT *, sum(incoming_usd - outgoing_usd) OVER (PARTITION BY org_id ORDER BY week_start) AS running_net_usd FROM weeks
