WITH RECURSIVE once AS (SELECT DISTINCT * RENAME (card_transaction_id AS id) FROM stg_card_transactions),
family AS (
    SELECT id, id AS root_transaction_id, org_id, transaction_type AS root_type, 0::BIGINT AS depth
    FROM once ANTI JOIN once AS parent ON parent.id = once.parent_transaction_id
    UNION ALL
    SELECT once.id, root_transaction_id, family.org_id, root_type, depth + 1
    FROM family JOIN once ON once.parent_transaction_id = family.id
), standing AS (
    SELECT id,
        if(transaction_type IN ('sale', 'capture'), abs(amount_usd), 0) AS charge,
        if(transaction_type = 'refund', abs(amount_usd), 0) AS refund
    FROM once
    WHERE is_approved AND NOT EXISTS (
        SELECT 1 FROM once AS child
        WHERE child.parent_transaction_id = once.id AND child.is_approved AND child.transaction_type = 'void'
    )
)
SELECT root_transaction_id, org_id, root_type, count(*) AS member_count, max(depth) AS max_depth,
    total(charge) AS charged_usd, total(refund) AS refunded_usd,
    units(refund) - units(charge) > 5000 AS is_over_refunded
FROM family LEFT JOIN standing USING (id)
GROUP BY ALL
HAVING count(*) > 1
