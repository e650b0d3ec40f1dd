SELECT org_id, account_status, completed_payments, paid / 1e6 AS payment_profit_usd,
    card_sales, sold / 1e6 AS card_profit_usd, (paid + sold) / 1e6 AS total_profit_usd,
    chargeback_count, ticket_count, (paid + sold) / nullif(ticket_count * 1e6, 0) AS profit_per_ticket_usd
FROM stg_organizations AS org,
LATERAL (
    SELECT count(*) AS completed_payments, units(gross_profit_usd) AS paid
    FROM current_payments AS own WHERE own.org_id = org.org_id AND own.status = 'completed'
),
LATERAL (
    SELECT count(*) AS card_sales, units(platform_fee_amount) - units(interchange_amount) AS sold
    FROM approved_sales AS own WHERE own.org_id = org.org_id
),
LATERAL (SELECT count(DISTINCT id) AS chargeback_count FROM chargebacks WHERE organization_id = org.org_id),
LATERAL (SELECT count(*) AS ticket_count FROM support_tickets WHERE organization_id = org.org_id)
WHERE is_customer_org
