WITH dated AS (
    SELECT feature_area, created_at::DATE AS ticket_date, org_id, linked_release_id,
        count(linked_release_id) OVER (PARTITION BY feature_area, ticket_date, linked_release_id) AS blames
    FROM stg_support_tickets
    WHERE created_at IS NOT NULL
), days AS (
    SELECT feature_area, ticket_date, count(*) AS ticket_count, count(DISTINCT org_id) AS org_count,
        first(linked_release_id ORDER BY blames DESC, linked_release_id DESC) AS top_release_id,
        max(blames) AS top_release_tickets
    FROM dated
    GROUP BY ALL
)
SELECT days.*, earlier / 28 AS baseline, ticket_count >= 5 AND 28 * ticket_count > 3 * earlier AS is_spike
FROM days, LATERAL (
    SELECT count(*) AS earlier FROM dated
    WHERE dated.feature_area IS NOT DISTINCT FROM days.feature_area
        AND dated.ticket_date BETWEEN days.ticket_date - 28 AND days.ticket_date - 1
)
