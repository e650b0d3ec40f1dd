SELECT sided_documents.*, rate AS issue_rate
FROM sided_documents JOIN rate_periods ON code = currency_code AND issued_on >= since AND issued_on < until
WHERE issued_on < DATE '2026-06-30' AND org_id IS NOT NULL AND amount IS NOT NULL
    AND ifnull(status, '') NOT IN ('draft', 'voided', 'canceled', 'rejected')
