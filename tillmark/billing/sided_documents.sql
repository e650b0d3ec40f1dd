SELECT id AS document_id, organization_id AS org_id, side, status, currency_code, amount, issued_on, due_on
FROM (SELECT *, 'payable' AS side FROM bills UNION SELECT *, 'receivable' FROM invoices)
JOIN billing_documents USING (id)
