SELECT ticket_week AS metric_time, feature_area,
    sum(ticket_count)::BIGINT AS total_support_tickets,
    sum(resolved_count)::BIGINT AS total_resolved_tickets,
    sum(sla_breached_count)::BIGINT AS sla_breach_count,
    mean(avg_hours_to_resolve) AS avg_hours_to_resolve,
    mean(avg_csat) AS avg_csat_score
FROM mart_support_tickets_by_feature_week
WHERE priority IN ('high', 'urgent')
GROUP BY ALL
