WITH aged AS (
    SELECT *, unnest([15, 30, 45, 60, 90, 180]) AS age FROM documents_in_books WHERE amount > 0
), paid AS (
    SELECT *, (
        SELECT ifnull(sum(exact(applied.amount)), 0) FROM (SELECT DISTINCT * FROM billing_payments) AS applied
        WHERE applied.document_id = aged.document_id AND paid_on <= issued_on + age
    ) AS so_far
    FROM aged WHERE last_day(issued_on) + age < DATE '2026-06-30'
)
SELECT side, date_trunc('month', issued_on)::DATE AS issue_month, age::BIGINT AS days_after,
    count(*) AS document_count, count(*) FILTER (exact(amount) - so_far <= 0.005) AS settled_count,
    sum(amount * issue_rate) AS issued_usd, sum(least(greatest(so_far, 0), amount) * issue_rate) AS paid_usd,
    paid_usd / issued_usd AS paid_share
FROM paid
GROUP BY 1, 2, 3
