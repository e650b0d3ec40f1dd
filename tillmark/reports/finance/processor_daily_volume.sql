WITH sales AS (
    SELECT processor_id, txn_date AS date_day, card_transaction_id, amount_usd
    FROM approved_sales
    WHERE processor_id IS NOT NULL AND txn_date IN (SELECT date_day FROM time_spine)
), days AS (
    SELECT date_day, unnest((SELECT list(DISTINCT processor_id) FROM sales)) AS processor_id
    FROM time_spine
    WHERE date_day BETWEEN (SELECT min(date_day) FROM sales) AND (SELECT max(date_day) FROM sales)
), daily AS (
    SELECT processor_id, date_day, count(card_transaction_id) AS sale_count, units(amount_usd) AS volume
    FROM days LEFT JOIN sales USING (processor_id, date_day)
    GROUP BY ALL
), running AS (
    SELECT *,
        sum(volume) OVER (PARTITION BY processor_id, last_day(date_day) ORDER BY date_day) AS this_month,
        sum(volume) OVER (PARTITION BY processor_id ORDER BY date_day ROWS 27 PRECEDING) AS four_weeks
    FROM daily
)
SELECT processor_id, date_day, sale_count, volume / 1e6 AS volume_usd,
    this_month / 1e6 AS month_to_date_usd, four_weeks / 1e6 AS trailing_28d_usd,
    four_weeks / nullif(sum(four_weeks) OVER (PARTITION BY date_day), 0) AS trailing_28d_share
FROM running
