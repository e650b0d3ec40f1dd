WITH entries AS (
    SELECT org_id, settled_at AS booked_at, net_settlement_amount AS settled, 0 AS lost
    FROM (SELECT DISTINCT * FROM stg_card_transactions) WHERE outcome = 'approved' AND settled IS NOT NULL
    UNION ALL
    SELECT org_id, resolved_at, 0, lost_usd
    FROM chargebacks_in_usd JOIN (SELECT DISTINCT chargeback_id, resolved_at FROM stg_chargebacks) USING (chargeback_id)
    WHERE lost_usd > 0
), days AS (
    SELECT org_id, booked_at::DATE AS ledger_date, count(*) AS entry_count, total(settled) AS money_in,
        sum(lost) AS money_out
    FROM entries WHERE org_id IS NOT NULL AND booked_at < TIMESTAMP '2026-06-30' GROUP BY ALL
), netted AS (
    SELECT *, list_reduce(nets, lambda before, today: today + least(before, 0)) AS net,
        greatest(net, 0) AS payout, greatest(-net, 0) AS shortfall
    FROM (SELECT *, list(money_in - money_out) OVER (PARTITION BY org_id ORDER BY ledger_date) AS nets FROM days)
)
SELECT org_id, ledger_date, entry_count, without_dust(money_in) AS settled_usd,
    without_dust(money_out) AS chargeback_usd, without_dust(payout) AS payout_usd,
    without_dust(shortfall) AS shortfall_usd
FROM netted
