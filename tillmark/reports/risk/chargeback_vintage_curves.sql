WITH sales AS (
    SELECT txn_month AS sale_month, amount_usd, unnest(range(7)) AS months_after,
        (SELECT min(received_at) FROM stg_chargebacks AS dispute
            WHERE dispute.card_transaction_id = sale.card_transaction_id
                AND received_at >= sale.created_at) AS disputed_at
    FROM approved_sales AS sale
), aged AS (
    SELECT *, date_diff('month', sale_month, disputed_at) <= months_after AS disputed,
        if(disputed, amount_usd, 0) AS amount_disputed
    FROM sales
    WHERE sale_month + to_months(months_after::INTEGER) <= DATE '2026-06-01'
)
SELECT sale_month, months_after, count(*) AS sale_count, count(*) FILTER (disputed) AS disputed_count,
    total(amount_disputed) AS disputed_usd, disputed_count / sale_count AS cumulative_rate
FROM aged
GROUP BY sale_month, months_after
