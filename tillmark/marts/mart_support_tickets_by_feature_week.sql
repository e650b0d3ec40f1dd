SELECT *,
    md5(concat_ws('-', key_part(ticket_week), key_part(feature_area), key_part(category),
        key_part(sub_category), key_part(priority), key_part(channel))) AS feature_week_key,
    ticket_week BETWEEN DATE '2025-08-11' AND DATE '2025-08-25' AS in_spike_window
FROM (
    SELECT ticket_week, feature_area, category, sub_category, priority, channel,
        count(*) AS ticket_count,
        count(*) FILTER (is_resolved) AS resolved_count,
        count(*) FILTER (sla_breached) AS sla_breached_count,
        count(*) FILTER (is_negative) AS negative_sentiment_count,
        count(*) FILTER (escalated) AS escalated_count,
        count(*) FILTER (is_v418_spike_ticket) AS spike_window_ticket_count,
        round(avg(time_to_resolution_seconds / 3600)::DECIMAL(28, 9), 2)::DOUBLE AS avg_hours_to_resolve,
        round(avg(read_double(csat_score))::DECIMAL(28, 10), 2)::DOUBLE AS avg_csat,
        count(*) FILTER (linked_release_id = 520000018) AS linked_to_v418
    FROM stg_support_tickets
    GROUP BY ALL
)
