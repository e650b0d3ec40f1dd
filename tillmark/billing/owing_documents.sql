SELECT sided_documents.*, exact(amount) - ifnull(so_far, 0) AS balance, DATE '2026-06-30' - due_on AS late, rate
FROM sided_documents
LEFT JOIN (
    SELECT document_id, sum(exact(amount)) AS so_far
    FROM (SELECT DISTINCT * FROM billing_payments) WHERE paid_on < DATE '2026-06-30' GROUP BY ALL
) USING (document_id)
LEFT JOIN rate_periods ON code = currency_code AND since <= DATE '2026-06-30' AND until > DATE '2026-06-30'
WHERE issued_on < DATE '2026-06-30' AND balance > 0.005 AND if(side = 'payable',
    status IN ('received', 'pending_approval', 'pending', 'approved', 'scheduled', 'disputed'),
    status IN ('sent', 'viewed', 'overdue', 'partially_paid'))
