WITH RECURSIVE pays AS (
    SELECT DISTINCT org_id, counterparty_id FROM current_payments
    WHERE direction = 'outbound' AND status = 'completed' AND org_id IS NOT NULL
), reached (org_id, hops, nearest_origin_id) USING KEY (org_id) AS (
    SELECT DISTINCT org_id, 0::BIGINT, org_id FROM stg_sanctions_screenings
    WHERE is_true_positive AND org_id IS NOT NULL
    UNION ALL
    SELECT far.org_id, min(hops) + 1, min(nearest_origin_id)
    FROM reached
    JOIN pays AS near ON near.org_id = reached.org_id
    JOIN pays AS far ON far.counterparty_id = near.counterparty_id
    WHERE far.org_id NOT IN (SELECT org_id FROM recurring.reached)
    GROUP BY far.org_id
)
SELECT * FROM reached
