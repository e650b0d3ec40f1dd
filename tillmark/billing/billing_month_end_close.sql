WITH moved AS (
    SELECT org_id, side, currency_code, issued_on AS day, amount AS issued, 0 AS paid FROM documents_in_books
    UNION ALL
    SELECT org_id, side, currency_code, greatest(paid_on, issued_on), 0, ifnull(applied.amount, 0)
    FROM (SELECT DISTINCT * FROM billing_payments) AS applied JOIN documents_in_books USING (document_id)
    WHERE paid_on < DATE '2026-06-30'
), carried AS (
    SELECT *, unnest(range(date_trunc('month', day), DATE '2026-06-30', INTERVAL 1 MONTH))::DATE AS close_month
    FROM moved
), closed AS (
    SELECT org_id, side, close_month,
        sum(if(day >= close_month, issued, 0) * own.rate) AS issued,
        sum(if(day >= close_month, paid, 0) * own.rate) AS paid,
        fsum((issued - paid) * closing.rate) AS balance
    FROM carried
    JOIN rate_periods AS own ON own.code = currency_code AND day >= own.since AND day < own.until
    JOIN rate_periods AS closing
        ON closing.code = currency_code
            AND last_day(close_month) >= closing.since AND last_day(close_month) < closing.until
    GROUP BY 1, 2, 3
), opened AS (
    SELECT *, lag(balance, 1, 0) OVER (PARTITION BY org_id, side ORDER BY close_month) AS opening,
        balance - opening - issued + paid AS revalued
    FROM closed
)
SELECT org_id, side, close_month, without_dust(opening) AS opening_usd, without_dust(issued) AS issued_usd,
    without_dust(paid) AS paid_usd, without_dust(revalued) AS revaluation_usd, without_dust(balance) AS closing_usd
FROM opened
