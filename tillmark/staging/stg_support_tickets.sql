SELECT *,
    status IN ('resolved', 'closed') AS is_resolved,
    sentiment = 'negative' AS is_negative,
    (feature_area = 'ocr_upload' AND created_at BETWEEN TIMESTAMP '2025-08-15' AND TIMESTAMP '2025-08-25')
        AS is_v418_spike_ticket,
    created_at::DATE - dayofweek(created_at)::INTEGER AS ticket_week,
    date_trunc('month', created_at)::DATE AS ticket_month
FROM (
    SELECT * REPLACE (
        read_bigint(created_by_user_id) AS created_by_user_id,
        read_bigint(assigned_user_id) AS assigned_user_id,
        read_bigint(linked_release_id) AS linked_release_id,
        read_timestamp(created_at) AS created_at,
        read_timestamp(first_response_at) AS first_response_at,
        read_timestamp(resolved_at) AS resolved_at,
        read_timestamp(closed_at) AS closed_at
    ) RENAME (id AS ticket_id, organization_id AS org_id)
    FROM support_tickets
)
