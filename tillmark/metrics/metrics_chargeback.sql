SELECT date_trunc('quarter', txn_month)::DATE AS metric_time, sector, is_subscription_box,
    sum(approved_sale_count)::BIGINT AS total_approved_sales,
    sum(chargeback_count)::BIGINT AS total_chargebacks,
    sum(exact(lost_amount_usd))::DOUBLE AS total_chargeback_losses,
    mean(chargeback_rate) AS avg_chargeback_rate
FROM mart_chargeback_rate_by_industry_month
GROUP BY ALL
