SELECT chargeback_id, org_id, currency_code,
    if(currency_code = 'USD', 1, received.rate) AS received_rate,
    if(currency_code = 'USD', 1, resolved.rate) AS resolved_rate,
    dispute_amount * received_rate AS disputed_usd,
    won_amount * resolved_rate AS won_usd,
    lost_amount * resolved_rate AS lost_usd,
    lost_amount * (resolved_rate - received_rate) AS fx_effect_usd
FROM (SELECT DISTINCT * FROM stg_chargebacks)
LEFT JOIN rate_periods AS received
    ON received.code = currency_code AND received_at::DATE >= received.since AND received_at::DATE < received.until
LEFT JOIN rate_periods AS resolved
    ON resolved.code = currency_code AND resolved_at::DATE >= resolved.since AND resolved_at::DATE < resolved.until
