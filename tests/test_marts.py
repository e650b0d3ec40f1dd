"""Tests for the marts against hand-computed expected results."""

from datetime import date
from pathlib import Path

from tests.helpers import at, rows
from tillmark import catalog
from tillmark.marts.tables import mart_support_tickets_by_feature_week, mart_table
from tillmark.warehouse import Warehouse

CUSTOMER = {
    "display_name": "Acme",
    "created_at": at("2025-01-01"),
    "account_status": "active",
    "industry_id": 30,
}
SALE = {
    "organization_id": 1,
    "transaction_type": "sale",
    "outcome": "approved",
    "created_at": "2025-01-10",
}


def test_org_summary_excludes_internal_and_unnamed_orgs_but_keeps_soft_deleted(
    spark, tables
):
    orgs = [
        CUSTOMER | {"deleted_at": "2025-02-01"},
        {"display_name": "[Internal] Ops"},
        {"display_name": None},
    ]
    summary = Warehouse(spark, tables(organizations=orgs))[catalog.ORG_SUMMARY]
    assert rows(
        summary, "org_id", "mrr_usd", "arr_usd", "is_grandfathered", "health_score"
    ) == [(1, 0.0, 0.0, None, None)]


def test_org_summary_uses_latest_billed_subscription_and_health_score(spark, tables):
    subscriptions = [
        ("active", "2025-01-01", 50.0),
        ("past_due", "2025-01-01", 60.0),
        ("canceled", "2025-06-01", 80.0),
    ]
    source_dir = tables(
        organizations=[CUSTOMER],
        subscriptions=[
            {
                "organization_id": 1,
                "status": status,
                "started_at": start,
                "mrr_usd": mrr,
            }
            for status, start, mrr in [*subscriptions, ("active", "n/a", 90.0)]
        ],
        customer_health_scores=[
            {"organization_id": 1, "score_date": day, "health_score": score}
            for day, score in [
                ("2026-01-08", 10),
                ("2026-01-08", 20),
                ("2026-01-01", 30),
                ("", 40),
            ]
        ],
    )
    assert rows(
        Warehouse(spark, source_dir)[catalog.ORG_SUMMARY], "mrr_usd", "health_score"
    ) == [(60.0, 20)]


def test_campaign_cohorts(spark, tables):
    churned = CUSTOMER | {"account_status": "churned"}
    last_touch = {"marketing_campaign_id": 7, "attribution_model": "last_touch"}
    source_dir = tables(
        organizations=[
            churned | {"churned_at": "2025-04-01 23:00:00"},
            churned | {"churned_at": "2025-04-02 00:00:00"},
            CUSTOMER,
            CUSTOMER | {"display_name": "[Internal] Ops"},
        ],
        marketing_campaigns=[
            {"id": 7, "spend_usd": "300"},
            {"id": 8, "spend_usd": "10"},
        ],
        campaign_attributions=[
            *[last_touch | {"organization_id": org_id} for org_id in range(1, 5)],
            {
                "organization_id": 1,
                "marketing_campaign_id": 8,
                "attribution_model": "first_touch",
            },
        ],
    )
    count_columns = (
        "attributed_orgs",
        "activated_orgs",
        "churned_orgs",
        "churned_within_90d",
    )
    mart = Warehouse(spark, source_dir)[catalog.CAMPAIGN_CHURN]
    assert rows(mart, "campaign_id", *count_columns, "churn_rate_90d", "cac_usd") == [
        (7, 4, 3, 2, 1, 0.25, 100.0),
        (8, 0, 0, 0, 0, None, None),
    ]


def test_activation_funnel_filters_orgs_by_creation_date(spark, tables):
    orgs = [
        CUSTOMER | {"created_at": at(time)}
        for time in ("2026-05-31 23:59", "2026-06-01 00:00")
    ]
    inbound = {
        "organization_id": 1,
        "direction": "inbound",
        "status": "completed",
        "completed_at": "2026-06-02",
    }
    funnel = Warehouse(spark, tables(organizations=orgs, payments=[inbound]))[
        catalog.ACTIVATION_FUNNEL
    ]
    assert rows(
        funnel,
        "org_id",
        "passed_legal_details",
        "had_legal_details_retry",
        "completed_first_payment",
    ) == [(1, None, None, False)]


def test_duplicate_kyc_check_fans_out_legal_details_attempts(spark, tables):
    attempts = [
        ("failed", "z_reason"),
        ("failed", "a_reason"),
        ("passed", "A_stale_reason"),
    ]
    source_dir = tables(
        organizations=[CUSTOMER],
        kyc_kyb_checks=[{"id": 5, "organization_id": 1}] * 2,
        kyc_kyb_check_steps=[
            {
                "kyc_kyb_check_id": 5,
                "step_name": "legal_details",
                "status": status,
                "failure_reason": reason,
            }
            for status, reason in attempts
        ],
    )
    columns = (
        "passed_legal_details",
        "passed_industry",
        "legal_details_attempts",
        "legal_details_failure_reason",
    )
    assert rows(Warehouse(spark, source_dir)[catalog.ACTIVATION_FUNNEL], *columns) == [
        (1, 0, 6, "a_reason")
    ]


def test_interchange_includes_declined_sales_and_allows_duplicate_keys(spark, tables):
    sale = SALE | {"processor_id": 40, "mcc_id": 50, "amount_usd": 100.0}
    source_dir = tables(
        organizations=[{"display_name": "[Internal] Ops"}],
        processors=[{"id": 40, "name": "Helios Acquiring"}],
        mcc_codes=[
            {"id": 50, "category": "goods", "risk_band": "high"},
            {"id": 51, "category": "goods"},
        ],
        card_transactions=[
            sale | {"interchange_amount": 2.0},
            sale | {"interchange_amount": 0.0, "outcome": "declined"},
            sale | {"transaction_type": "refund"},
            sale | {"processor_id": 99},
            sale | {"mcc_id": 51, "amount_usd": 0.0},
        ],
    )
    mart = Warehouse(spark, source_dir)[catalog.CARD_INTERCHANGE]
    columns = (
        "txn_count",
        "volume_usd",
        "effective_interchange_rate",
        "decline_rate",
        "helios_volume_share",
    )
    assert rows(mart, *columns) == [
        (1, 0.0, None, 0.0, None),
        (2, 200.0, 0.01, 0.5, 1.0),
    ]
    assert mart.select("processor_month_key").distinct().count() == 1


def test_chargebacks_are_counted_by_received_month_only_in_months_with_sales(
    spark, tables
):
    source_dir = tables(
        organizations=[CUSTOMER],
        industries=[{"id": 30, "name": "Retail", "typical_chargeback_rate": 0.01}],
        card_transactions=[SALE] * 4 + [SALE | {"created_at": "n/a"}],
        chargebacks=[
            {"organization_id": 1, "received_at": day}
            for day in ("2025-01-31", "2025-02-01", "n/a")
        ],
    )
    mart = Warehouse(spark, source_dir)[catalog.CHARGEBACK_RATE]
    assert rows(
        mart, "txn_month", "chargeback_count", "chargeback_rate", "cb_rate_vs_baseline"
    ) == [
        (None, 0, 0.0, -0.01),
        (date(2025, 1, 1), 1, 0.25, 0.24),
    ]


def test_support_mart_skips_unparseable_scores_and_is_partitioned_by_week(
    spark, tables, target
):
    tickets = [
        {
            "created_at": "2025-08-20",
            "csat_score": score,
            "time_to_resolution_seconds": seconds,
        }
        for score, seconds in [("5", 3600), ("4", 7236), ("n/a", None)]
    ]
    mart = mart_support_tickets_by_feature_week(
        spark, tables(support_tickets=[*tickets, {}]), target
    )
    expected = [(None, 1, None, None), (True, 3, 4.5, 1.51)]
    assert (
        rows(
            mart, "in_spike_window", "ticket_count", "avg_csat", "avg_hours_to_resolve"
        )
        == expected
    )
    assert rows(mart_table(spark, target, catalog.SUPPORT_LOAD).read()) == rows(mart)
    assert len(list(Path(target).rglob("ticket_week=*"))) == 2


def test_time_spine_has_no_missing_days(spark, empty):
    days = [day for (day,) in rows(Warehouse(spark, empty)[catalog.TIME_SPINE])]
    assert (len(set(days)), days[0], days[-1]) == (
        5479,
        date(2020, 1, 1),
        date(2034, 12, 31),
    )


def test_dependency_levels_are_in_topological_order():
    built = set()
    for level in catalog.group_by_dependency_level(catalog.MODELS.values()):
        assert {
            name for model in level for name in model.inputs if name in catalog.MODELS
        } <= built
        built |= {model.name for model in level}
    assert built == set(catalog.MODELS)
