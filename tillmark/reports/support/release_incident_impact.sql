WITH blamed AS (
    SELECT *, min(created_at) OVER (PARTITION BY linked_release_id, org_id) AS hit_at,
        is_customer_org AND hit_at <= ifnull(churned_at, TIMESTAMP 'infinity') AS affected,
        affected AND hit_at + INTERVAL 90 DAY <= TIMESTAMP '2026-06-30' AS observed
    FROM stg_support_tickets LEFT JOIN stg_organizations USING (org_id)
    WHERE linked_release_id IS NOT NULL AND (created_at >= TIMESTAMP '2026-06-30') IS NOT TRUE
)
SELECT linked_release_id AS release_id, min(created_at) AS first_ticket_at, count(*) AS ticket_count,
    count(*) FILTER (escalated) AS escalated_count,
    count(*) FILTER (sla_breached) AS sla_breached_count,
    count(DISTINCT org_id) FILTER (affected) AS affected_customers,
    count(DISTINCT org_id) FILTER (observed) AS observed_customers,
    count(DISTINCT org_id) FILTER (observed AND churned_at < hit_at + INTERVAL 90 DAY) AS lost_customers,
    lost_customers / nullif(observed_customers, 0) AS loss_rate
FROM blamed
GROUP BY 1
