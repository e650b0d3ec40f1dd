WITH compared AS (
    SELECT *, lag(mrr, 1, 0) OVER history AS was, count(*) FILTER (mrr > 0) OVER history AS months_paid
    FROM org_monthly_mrr
    WINDOW history AS (PARTITION BY org_id ORDER BY mrr_month)
)
SELECT mrr_month,
    sum(was)::DOUBLE AS opening_usd,
    sum(if(was = 0 AND months_paid = 1, mrr, 0))::DOUBLE AS new_usd,
    sum(if(was = 0 AND months_paid > 1, mrr, 0))::DOUBLE AS reactivated_usd,
    sum(if(was > 0 AND mrr > was, mrr - was, 0))::DOUBLE AS expansion_usd,
    sum(if(mrr > 0 AND mrr < was, was - mrr, 0))::DOUBLE AS contraction_usd,
    sum(if(mrr = 0, was, 0))::DOUBLE AS churned_usd,
    sum(mrr)::DOUBLE AS closing_usd,
    count(*) FILTER (mrr > 0) AS paying_orgs
FROM compared
GROUP BY mrr_month
