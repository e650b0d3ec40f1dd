from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_results, at, executed_plan, collect_as_dict, rows
from tillmark.catalog import CHARGEBACK_RATE
from tillmark.operators.frames import create_local_df
from tillmark.quality import audits
from tillmark.quality.assertions import chargeback_ramp, cohort_churn_lift
from tillmark.quality.checks import (
    WARN,
    AcceptedValues,
    NonNegative,
    NotNull,
    Unique,
    run_checks,
)
from tillmark.quality.findings import check_non_negative
from tillmark.quality.freshness import feed_freshness
from tillmark.quality.quarantine import (
    FEEDS,
    ValidatedFeed,
    with_clean_feeds,
    quarantine_bad_rows,
    validate_feeds,
    with_quarantine_reason,
)
from tillmark.quality.suites import MART_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from tillmark.reports.finance.payments import payments_weekly_margin
from tillmark.sources.reader import Sources
from tillmark.warehouse import Warehouse

SAMPLE_CHECKS = [
    Unique("t", "x"),
    NotNull("t", "x", severity=WARN),
    AcceptedValues("t", "x", (1,)),
    NonNegative("t", "x"),
]


def test_suites_declare_expected_check_counts():
    all_checks = (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)
    assert (len(SOURCE_CHECKS), len(STAGING_CHECKS), len(MART_CHECKS)) == (37, 36, 16)
    assert Counter(check.name for check in all_checks) == {
        "unique": 24,
        "not_null": 40,
        "accepted_values": 23,
        "cohort_churn_lift": 1,
        "chargeback_ramp": 1,
    }
    assert sum(check.severity == WARN for check in all_checks) == 9


def test_run_checks_counts_violations_in_single_scan(spark, tmp_path):
    create_local_df(
        spark, zip([1, 1, -2, -2, None, None, None]), "x int"
    ).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    report_df = run_checks(spark, {"t": df}, SAMPLE_CHECKS)
    assert rows(report_df, "check_name", "failures", "status") == [
        ("accepted_values", 1, "error"),
        ("non_negative", 2, "error"),
        ("not_null", 3, "warn"),
        ("unique", 2, "error"),
    ]
    violation_counts = {
        check.name: check.violations(df).count() for check in SAMPLE_CHECKS
    }
    assert violation_counts == collect_as_dict(report_df, "check_name", "failures")
    assert executed_plan(report_df).count("FileScan") == 1


def test_valid_rows_pass_all_checks(spark):
    report_df = run_checks(
        spark, {"t": create_local_df(spark, [(1,)], "x int")}, SAMPLE_CHECKS
    )
    assert set(rows(report_df, "failures", "status")) == {(0, "pass")}


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="fatal"):
        NotNull("t", "x", severity="fatal")


def test_check_non_negative_accepts_staging_model_and_allows_negative_zero(
    spark, tables
):
    payments = [
        {"platform_fee_amount": -0.0},
        {"platform_fee_amount": 1.0, "third_party_fee_amount": "3"},
    ]
    losses_df = check_non_negative(
        spark,
        tables(payments=payments),
        [NonNegative("stg_payments", "gross_profit_usd")],
    )
    assert rows(losses_df) == [("stg_payments", "gross_profit_usd", 2, -2.0)]


@pytest.mark.parametrize(
    ("flagged", "passed"), [(0.3, True), (0.2999, False), (None, True)]
)
def test_churn_lift_passes_at_threshold_and_on_missing_data(spark, flagged, passed):
    data = [(True, 5, flagged), (False, 20, 0.1), (False, 50, 0.3), (False, 19, 1.0)]
    df = create_local_df(
        spark,
        data,
        "is_bad_fit_campaign boolean, attributed_orgs int, churn_rate_90d double",
    )
    assert rows(cohort_churn_lift(df)) == [(flagged, 2, 0.2, passed)]


@pytest.mark.parametrize(
    ("late", "passed"), [(0.02, True), (0.01, False), (None, True)]
)
def test_chargeback_ramp_requires_rate_increase(spark, late, passed):
    data = [
        (True, date(2025, 6, 1), 0.01),
        (True, date(2025, 7, 1), 0.9),
        (False, date(2026, 1, 1), 0.9),
    ]
    data += [(True, date(2026, 6, 1), late)] if late else []
    rates_df = create_local_df(
        spark,
        data,
        "is_subscription_box boolean, txn_month date, chargeback_rate double",
    )
    assert rows(chargeback_ramp(rates_df)) == [(0.01, late, passed)]


def test_union_of_clean_and_quarantined_rows_equals_raw_feed(spark, awkward, target):
    sources = Sources.in_folder(spark, awkward)
    for validated in validate_feeds(spark, sources, target):
        raw_df = sources.read(validated.feed)
        clean_df = validated.clean()
        assert clean_df.dtypes == raw_df.dtypes
        assert Unique(validated.feed, "id").violations(clean_df).isEmpty()
        assert_same_results(
            clean_df.union(validated.quarantined().drop("reason")), raw_df
        )


def test_reports_on_clean_feeds_skip_deduplication_shuffle(spark, awkward, target):
    quarantine_bad_rows(spark, awkward, target)
    trusted_sources = with_clean_feeds(Sources.in_folder(spark, awkward), target)
    baseline_sources = Sources.from_frames(
        spark, {feed: trusted_sources.read(feed) for feed in FEEDS}
    )
    for report in (audits.card_feed_lateness, payments_weekly_margin):
        optimized_df = report(spark, trusted_sources)
        baseline_df = report(spark, baseline_sources)
        assert_same_results(optimized_df, baseline_df)
        assert (
            executed_plan(optimized_df).count("Exchange")
            == executed_plan(baseline_df).count("Exchange") - 1
        )


def test_invalid_latest_version_does_not_restore_older_version_and_rerun_overwrites(
    spark, tables, target
):
    older = {"id": 1, "amount_usd": 5.0, "loaded_at": at("2026-01-01")}
    latest = {"id": 1, "direction": "sideways", "loaded_at": at("2026-01-02")}
    unknown_status = {
        "id": 2,
        "amount_usd": 5.0,
        "status": "on_hold",
        "completed_at": "n/a",
    }
    quarantined_df = quarantine_bad_rows(
        spark, tables(payments=[older, older, latest, unknown_status]), target
    )
    assert rows(quarantined_df, "id", "reason") == [
        (1, "missing_amount"),
        (1, "repeat"),
        (1, "superseded"),
    ]
    assert rows(ValidatedFeed(spark, target, "payments").clean(), "id") == [(2,)]

    assert quarantine_bad_rows(spark, tables(payments=[older]), target).isEmpty()
    assert rows(ValidatedFeed(spark, target, "payments").clean(), "id") == [(1,)]


def test_quarantine_reason_preserves_all_duplicates_in_single_scan(spark, tables):
    raw_df = Sources.in_folder(spark, tables(chargebacks=[{"id": 1}] * 20_002)).read(
        "chargebacks"
    )
    counts_df = (
        with_quarantine_reason(raw_df, "chargebacks")
        .groupBy(*raw_df.columns, "reason")
        .count()
    )
    assert collect_as_dict(counts_df, "reason", "count") == {
        "clean": 1,
        "repeat": 20_001,
    }
    assert "ReusedExchange" in executed_plan(counts_df)


def test_reconciliation_totals_match_feed_and_mart(spark, awkward):
    warehouse = Warehouse(spark, awkward)
    totals_df = (
        audits.chargeback_mart_reconciliation(spark, awkward)
        .groupBy("fate")
        .sum("chargeback_count")
    )
    counts = dict(rows(totals_df))
    assert sum(counts.values()) == warehouse["chargebacks"].count()
    assert (
        counts["counted"]
        == warehouse[CHARGEBACK_RATE].agg(F.sum("chargeback_count")).first()[0]
    )


def test_freshness_flags_stale_and_empty_feeds(spark, tables):
    source_dir = tables(
        card_transactions=[{"loaded_at": at("2026-06-29 12:00")}],
        payments=[
            {"loaded_at": at("2026-06-29 11:00")},
            {"loaded_at": at("2026-07-01")},
        ],
    )
    freshness_df = feed_freshness(spark, source_dir).where("clock = 'loaded_at'")
    assert rows(freshness_df, "source_name", "hours_silent", "status") == [
        ("billing_payments", None, "error"),
        ("card_transactions", 12.0, "pass"),
        ("chargebacks", None, "error"),
        ("payments", 13.0, "warn"),
    ]
