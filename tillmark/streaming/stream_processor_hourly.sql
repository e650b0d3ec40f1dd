SELECT date_trunc('hour', created_at) AS hour_start, processor_id,
    count(*) AS sale_count,
    count(*) FILTER (is_approved) AS approved_count,
    count(*) FILTER (is_declined) AS declined_count,
    total(amount_approved) AS approved_usd,
    declined_count / sale_count AS decline_rate
FROM (SELECT DISTINCT *, if(is_approved, amount_usd, 0) AS amount_approved FROM stg_card_transactions)
WHERE is_sale AND created_at IS NOT NULL
GROUP BY 1, 2
