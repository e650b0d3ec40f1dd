WITH paired AS (
    SELECT payment_id, payment.org_id, payment.currency_code, payment.amount, payment.status,
        payment.loaded_at IS NULL AS unknown, count(applied.id) AS application_count,
        round(ifnull(sum(exact(applied.amount)), 0), 2) AS cents,
        bool_or(side IS NULL) AS lacks_document,
        bool_or((document.org_id = payment.org_id AND document.currency_code = payment.currency_code
            AND direction = if(side = 'payable', 'outbound', 'inbound')) IS NOT TRUE) AS misplaced
    FROM current_payments AS payment
    FULL JOIN (SELECT DISTINCT * FROM billing_payments WHERE payment_id IS NOT NULL) AS applied USING (payment_id)
    LEFT JOIN sided_documents AS document USING (document_id)
    WHERE payment.status = 'completed' OR applied.id IS NOT NULL
    GROUP BY ALL
)
SELECT payment_id, org_id, currency_code, amount, application_count, cents::DOUBLE AS applied_amount,
    CASE WHEN unknown THEN 'unknown_payment' WHEN cents = 0 THEN 'unapplied'
        WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
        WHEN lacks_document THEN 'unknown_document' WHEN misplaced THEN 'wrong_document'
        WHEN cents > ifnull(exact(amount), 0) + 0.005 THEN 'over_applied'
        WHEN cents < ifnull(exact(amount), 0) - 0.005 THEN 'under_applied' ELSE 'matched' END AS finding
FROM paired
