"""Model and column descriptions, published as catalog comments for SQL users."""

from tillmark import catalog
from tillmark.storage.views import CatalogView

MODEL_DESCRIPTIONS = {
    "stg_organizations": "Every account, typed, with its status, tenure and whether it is a customer.",
    "stg_payments": "Every loaded version of each payment, typed, with its profit, outcome and duration.",
    "stg_card_transactions": "Every delivered card operation, typed. A redelivered row appears each time.",
    "stg_chargebacks": "Every delivered dispute, typed, with its outcome. Amounts are in its own currency.",
    "stg_subscriptions": "Each spell of an org on a plan, typed, with migrations and special terms flagged.",
    "stg_customer_health_scores": "Weekly health snapshots of live orgs, typed, with warning signs flagged.",
    "stg_kyc_check_steps": "Each attempt at a step of an identity check, typed, with the step's position.",
    "stg_sanctions_screenings": "Each watch-list screening, typed, with its outcome and any delay flagged.",
    "stg_support_tickets": "Each support ticket, typed, with its week, month and resolution.",
    "stg_marketing_campaigns": "Each campaign, typed, with the figures that the marketing tool claims for it.",
    catalog.ORG_SUMMARY: "One row per customer org: its plan, partner, industry, live subscription and latest health.",
    catalog.CAMPAIGN_CHURN: "One row per campaign: the orgs that it touched last, their early churn and their cost.",
    catalog.ACTIVATION_FUNNEL: "One row per customer org of 30 days or more: its path to a first completed payment.",
    catalog.CARD_INTERCHANGE: "Card sales and their cost by month, processor, merchant category, plan and partner.",
    catalog.CHARGEBACK_RATE: "Approved sales and disputes by industry and month, against the industry's baseline.",
    catalog.SUPPORT_LOAD: "Tickets and service levels by week, feature area, category, priority and channel.",
    catalog.TIME_SPINE: "One row per calendar day, to join to where a series must have no gaps.",
}

# A column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "account_status": "Where the account stands, from trial to churned.",
    "amount_usd": "The amount in USD, at the rate at which it was booked.",
    "arr_usd": "Annual recurring revenue in USD.",
    "attributed_orgs": "Orgs whose latest last touch was this campaign.",
    "avg_csat": "Mean satisfaction from 1 to 5, over the tickets that were rated.",
    "avg_hours_to_resolve": "Mean hours to resolution, over the tickets that have a duration.",
    "avg_interchange_bps": "Mean interchange rate in basis points, not weighted by amount.",
    "cac_usd": "Spend per acquired customer in USD.",
    "campaign_id": "The id of the marketing campaign.",
    "campaign_start_date": "The day on which the campaign began.",
    "campaign_type": "How the campaign reaches prospects, such as paid search or referral.",
    "card_transaction_id": "The id of the card operation.",
    "cb_rate_vs_baseline": "The chargeback rate less the rate that is typical of the industry.",
    "chargeback_id": "The id of the dispute.",
    "chargeback_rate": "Disputes received in the month per approved sale of the month.",
    "churn_rate_90d": "The share of the campaign's orgs that churned within 90 days.",
    "churn_risk_score": "An upstream system's estimate of the chance of churn, from 0 to 1.",
    "cohort_month": "The first day of the month in which the org registered.",
    "days_as_customer": "Whole days from registration to churn, or to the reporting time.",
    "days_reg_to_first_payment": "Whole days from registration to the first completed outbound payment.",
    "direction": "Whether the org pays (outbound) or is paid (inbound).",
    "effective_interchange_rate": "Interchange cost divided by volume.",
    "feature_area": "The part of the product that the ticket is about.",
    "feature_week_key": "A hash of the week and the five ticket attributes.",
    "gross_profit_usd": "The platform's fee less any third-party fee.",
    "health_band": "Green, yellow or red.",
    "health_score": "Overall account health, from 0 to 100.",
    "health_score_id": "The id of the snapshot. Of two for one day, the higher counts.",
    "helios_volume_share": "The share of the row's volume that went through the processor under watch.",
    "industry_month_key": "A hash of the industry's name and the month.",
    "is_bad_fit_campaign": "Whether this is the campaign under watch for poor-fit signups.",
    "is_bad_fit_campaign_org": "Whether the org signed up through the campaign under watch.",
    "is_customer_org": "False for the platform's own accounts.",
    "is_grandfathered": "Whether the subscription's special terms grant unlimited usage.",
    "is_q4": "Whether the operation fell in November or December. October does not count.",
    "is_sleeping": "Whether inactivity is the org's main risk signal.",
    "is_subscription_box": "Whether this is the industry under watch for rising disputes.",
    "legal_details_attempts": "Attempts at the legal-details step, over all the org's checks.",
    "mrr_usd": "Monthly recurring revenue in USD.",
    "org_created_month": "The first day of the month in which the org registered.",
    "org_id": "The id of the organization.",
    "outcome": "How the operation or screening ended.",
    "partner_short_code": "The code of the sales partner that brought the org.",
    "payment_id": "The id of the payment, which all its versions share.",
    "plan_tier": "The tier of the plan that the org has today.",
    "priority": "Low, medium, high or urgent.",
    "reason_category": "The broad ground of the dispute, such as fraud.",
    "screening_id": "The id of the screening.",
    "sentiment": "Positive, neutral or negative.",
    "status": "The state that the source reports, unchanged.",
    "step_id": "The id of the attempt.",
    "step_name": "Which of the four steps of an identity check was attempted.",
    "subscription_id": "The id of the subscription.",
    "ticket_id": "The id of the ticket.",
    "ticket_week": "The Sunday that begins the ticket's week, in UTC.",
    "transaction_type": "Sale, refund, void, auth or capture.",
    "txn_month": "The first day of the month of the card operation, in UTC.",
    "volume_usd": "The amounts of all sales in USD, declined ones included.",
}


def build_documented_view(database: str, model: str, columns: list[str]) -> CatalogView:
    """Return the catalog view definition for a model, with its description and column comments."""
    comments = {
        name: COLUMN_DESCRIPTIONS[name]
        for name in columns
        if name in COLUMN_DESCRIPTIONS
    }
    return CatalogView(f"{database}.{model}", MODEL_DESCRIPTIONS[model], comments)
