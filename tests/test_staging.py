"""Staging model tests with hand-computed expected values."""

from dataclasses import replace
from datetime import date

import pytest

from tests.helpers import at, executed_plan, rows
from tillmark.catalog import STAGING, get_models_by_tag
from tillmark.config import DEFAULT_SETTINGS
from tillmark.session import spark_settings
from tillmark.staging import views
from tillmark.warehouse import Warehouse


def collect_ordered_by_id(df, *columns):
    """Collect the given columns sorted by ID (the first column of `df`), which matches the input row order."""
    values = [row[1:] for row in rows(df, df.columns[0], *columns)]
    return values if len(columns) > 1 else [value for (value,) in values]


def test_internal_org_requires_exact_name_prefix(spark, tables):
    names = ["Acme", "[Internal] Ops", "[internal] Ops", " [Internal]", "I", None]
    df = views.stg_organizations(
        spark, tables(organizations=[{"display_name": name} for name in names])
    )
    assert collect_ordered_by_id(df, "is_customer_org") == [
        True,
        False,
        True,
        True,
        True,
        None,
    ]


def test_tenure_ends_at_churn_or_as_of_time(spark, tables):
    org = {"created_at": at("2026-06-28 12:00")}
    source_dir = tables(
        organizations=[
            org | {"churned_at": "n/a"},
            org | {"churned_at": "2026-06-26"},
            {},
        ]
    )
    assert collect_ordered_by_id(
        views.stg_organizations(spark, source_dir), "days_as_customer"
    ) == [1, -2, None]
    assert collect_ordered_by_id(
        views.stg_organizations(spark, source_dir, as_of=at("2026-07-09")),
        "days_as_customer",
    ) == [10, -2, None]


def test_handles_unparseable_fee_and_screening_id(spark, tables):
    blank_payment = {
        "platform_fee_amount": 3.0,
        "third_party_fee_amount": "",
        "sanctions_screening_id": "",
    }
    df = views.stg_payments(
        spark, tables(payments=[blank_payment, {"third_party_fee_amount": "1"}])
    )
    assert collect_ordered_by_id(
        df, "gross_profit_usd", "sanctions_screening_id", "was_sanctions_screened"
    ) == [
        (3.0, None, True),
        (None, None, False),
    ]


def test_hours_to_complete_counts_whole_hours(spark, tables):
    payment = {
        "initiated_at": at("2025-01-01 10:59"),
        "completed_at": "2025-01-01 11:01:00",
    }
    assert collect_ordered_by_id(
        views.stg_payments(spark, tables(payments=[payment])), "hours_to_complete"
    ) == [0]


def test_holiday_season_starts_in_november_utc(spark, tables):
    timestamps = [
        "2025-10-31 23:59:59",
        "2025-11-01",
        "2025-10-31T20:00:00-05:00",
        "2025",
    ]
    df = views.stg_card_transactions(
        spark, tables(card_transactions=[{"created_at": ts} for ts in timestamps])
    )
    assert collect_ordered_by_id(df, "is_q4") == [False, True, True, None]


def test_accepted_chargeback_counts_as_lost_without_financial_loss(spark, tables):
    df = views.stg_chargebacks(
        spark, tables(chargebacks=[{"status": "accepted", "lost_amount": 0.0}])
    )
    assert collect_ordered_by_id(
        df, "merchant_won", "merchant_lost", "has_financial_loss"
    ) == [(False, True, False)]


def test_grandfathered_flag_uses_string_pattern_match(spark, tables):
    terms = [
        '{"unlimited_usage": true}',
        '{"unlimited_usage":true}',
        "x" * 50_000 + '"unlimited-usage": true',
        None,
    ]
    source_dir = tables(subscriptions=[{"custom_pricing_json": text} for text in terms])
    assert collect_ordered_by_id(
        views.stg_subscriptions(spark, source_dir), "is_grandfathered"
    ) == [True, False, True, None]


def test_health_thresholds(spark, tables):
    cases = [
        (0.70, 4, 15),
        (0.69, 5, 15),
        (None, 4, 14),
        (1.0, None, 14),
        (0.0, None, 15),
    ]
    columns = ("churn_risk_score", "login_count_30d", "days_since_last_login")
    source_dir = tables(
        customer_health_scores=[dict(zip(columns, case)) for case in cases]
    )
    df = views.stg_customer_health_scores(spark, source_dir)
    assert collect_ordered_by_id(df, "is_high_churn_risk") == [
        True,
        False,
        None,
        True,
        False,
    ]
    assert collect_ordered_by_id(df, "shows_login_decline") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_step_order_is_derived_from_step_name(spark, tables):
    steps = [
        {"step_name": name, "step_number": 9}
        for name in ("legal_details", "selfie", None)
    ]
    assert collect_ordered_by_id(
        views.stg_kyc_check_steps(spark, tables(kyc_kyb_check_steps=steps)),
        "step_order",
    ) == [3, None, None]


def test_potential_match_is_false_positive_regardless_of_review_outcome(spark, tables):
    source_dir = tables(
        sanctions_screenings=[
            {"outcome": "potential_match", "review_outcome": "confirmed"}
        ]
    )
    df = views.stg_sanctions_screenings(spark, source_dir)
    assert collect_ordered_by_id(df, "is_false_positive", "is_true_positive") == [
        (True, False)
    ]


def test_incident_window_ends_at_start_of_end_date(spark, tables):
    timestamps = ["2025-08-15", "2025-08-25 00:00:00", "2025-08-25 00:00:01"]
    source_dir = tables(
        support_tickets=[
            {"feature_area": "ocr_upload", "created_at": ts} for ts in timestamps
        ]
    )
    assert collect_ordered_by_id(
        views.stg_support_tickets(spark, source_dir),
        "is_v418_spike_ticket",
        "ticket_week",
    ) == [
        (True, date(2025, 8, 10)),
        (True, date(2025, 8, 24)),
        (False, date(2025, 8, 24)),
    ]


def test_reported_churn_rate_and_configured_bad_fit_campaign(spark, tables):
    counts = [(0, "3"), (8, "2.0")]
    source_dir = tables(
        marketing_campaigns=[
            {"signups_count": n, "churned_within_90d_count": text} for n, text in counts
        ]
    )
    df = views.stg_marketing_campaigns(
        spark, source_dir, replace(DEFAULT_SETTINGS, bad_fit_campaign_id=2)
    )
    assert collect_ordered_by_id(
        df, "churned_within_90d_count", "churn_rate_90d", "is_bad_fit_campaign"
    ) == [
        (3, None, False),
        (None, 0.25, True),
    ]


@pytest.mark.parametrize("name", [model.name for model in get_models_by_tag(STAGING)])
def test_staging_view_is_queryable_without_shuffles_or_python_udfs(
    spark, awkward, name
):
    views.publish_temp_view(Warehouse(spark, awkward), name)
    plan = executed_plan(spark.sql(f"SELECT * FROM {name}"))
    assert "FileScan" in plan and "Exchange" not in plan and "Python" not in plan


def test_scan_uses_flag_predicate_pushdown_and_column_pruning(spark, awkward):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            views.stg_card_transactions(spark, awkward)
            .where("is_sale")
            .select("org_id")
        )
    assert "EqualTo(transaction_type,sale)" in plan
    assert "ReadSchema: struct<organization_id:bigint,transaction_type:string>" in plan
