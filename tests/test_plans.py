"""Tests for builds, refreshes and incremental loads, covering write scope and failure recovery."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_results,
    at,
    failing_write,
    collect_as_dict,
    read_raw_rows,
    rows,
    run_sql,
)
from tillmark import catalog
from tillmark.marts.tables import mart_card_interchange_by_processor_month, mart_table
from tillmark.plans.build import (
    build_from_clean_feeds,
    check_results,
    daily_build,
    rebuild_changed_models,
)
from tillmark.plans.current_payments import CurrentPayments, merge_payments
from tillmark.plans.late_interchange import refresh_interchange
from tillmark.plans.refresh import (
    RefreshRun,
    refresh_marts,
    refresh_tagged_marts,
    resume_refresh,
)
from tillmark.sources.conform import SchemaError
from tillmark.sources.reader import Sources
from tillmark.sources.schemas import SOURCE_COLUMNS
from tillmark.statements import render_statement
from tillmark.warehouse import Warehouse

MARTS = [model.name for model in catalog.get_models_by_tag(catalog.MART)]

PAYMENT = {
    "id": 1,
    "organization_id": 1,
    "direction": "outbound",
    "status": "completed",
    "amount_usd": 5.0,
}
SALE = {
    "organization_id": 1,
    "processor_id": 40,
    "transaction_type": "sale",
    "outcome": "approved",
    "amount_usd": 10.0,
    "interchange_rate_bps": 150,
    "created_at": "2026-01-10",
}
ORG = {
    "display_name": "Acme",
    "partner_id": 2,
    "current_plan_id": 3,
    "industry_id": 30,
    "created_at": at("2026-05-15"),
}
HEALTHY_SOURCES = {
    "organizations": [ORG],
    "customer_health_scores": [
        {"organization_id": 1, "health_score": 80, "churn_risk_score": 0.1}
    ],
    "payments": [PAYMENT],
    "card_transactions": [SALE],
    "support_tickets": [{"created_at": "2026-01-10"}],
    "industries": [{"id": 30}],
    "processors": [{"id": 40}],
}


def get_mart_versions(spark, target):
    return {name: mart_table(spark, target, name).version() for name in MARTS}


def get_non_passing_statuses(report):
    return collect_as_dict(report.where("status <> 'pass'"), "model", "status")


def test_check_error_skips_only_downstream_models_and_preserves_their_tables(
    spark, tables, target
):
    assert (
        get_non_passing_statuses(daily_build(spark, tables(**HEALTHY_SOURCES), target))
        == {}
    )
    assert check_results(spark, target).read().count() == 89
    assert spark.table("stg_support_tickets").count() == 1

    report = daily_build(
        spark, tables(**HEALTHY_SOURCES | {"payments": [PAYMENT, PAYMENT]}), target
    )
    assert get_non_passing_statuses(report) == {
        "stg_payments": "skipped",
        catalog.ACTIVATION_FUNNEL: "skipped",
    }
    assert get_mart_versions(spark, target) == dict.fromkeys(MARTS, 2) | {
        catalog.ACTIVATION_FUNNEL: 1
    }
    failed_checks = check_results(spark, target).read().where("status <> 'pass'")
    assert rows(failed_checks, "table_name", "check_name") == [("payments", "unique")]


def test_warnings_do_not_block_build_and_mart_with_failed_checks_is_written(
    spark, tables, target
):
    overrides = {
        "payments": [PAYMENT | {"status": "on_hold"}],
        "customer_health_scores": [],
        "card_transactions": [SALE | {"interchange_rate_bps": None}],
    }
    source_dir = tables(**HEALTHY_SOURCES | overrides)
    report = daily_build(spark, source_dir, target)
    assert get_non_passing_statuses(report) == {
        catalog.ORG_SUMMARY: "warn",
        catalog.CARD_INTERCHANGE: "error",
    }
    assert get_mart_versions(spark, target) == dict.fromkeys(MARTS, 1)
    assert_same_results(report, run_sql(render_statement("daily_build"), source_dir))


def test_invalid_schema_fails_build_before_any_write(spark, empty, target):
    sources = Sources.in_folder(spark, empty)
    source_dfs = {name: sources.read(name) for name in SOURCE_COLUMNS} | {
        "mcc_codes": sources.read("plans")
    }
    with pytest.raises(SchemaError, match="mcc_codes"):
        daily_build(spark, Sources.from_frames(spark, source_dfs), target)
    assert not Path(target).exists()


def test_build_from_clean_feeds_deduplicates_redelivered_rows(spark, tables):
    dirty_feeds = {
        "payments": [PAYMENT] * 2,
        "card_transactions": [SALE | {"id": 1}] * 3 + [SALE | {"outcome": "OK"}],
    }
    report = build_from_clean_feeds(spark, tables(**HEALTHY_SOURCES | dirty_feeds))
    assert get_non_passing_statuses(report) == {}
    assert (
        collect_as_dict(report, "model", "control_total")[catalog.CARD_INTERCHANGE]
        == 10.0
    )


def test_rebuild_changed_models_reads_production_and_writes_only_affected_marts(
    spark, tables, tmp_path
):
    production_dir = str(tmp_path / "production")
    trial_dir = str(tmp_path / "trial")
    refresh_tagged_marts(
        spark, tables(**HEALTHY_SOURCES), production_dir, ["acquisition"]
    )
    versions_before = get_mart_versions(spark, production_dir)

    report = rebuild_changed_models(
        spark, tables(payments=[PAYMENT]), trial_dir, ["stg_payments"], production_dir
    )
    assert rows(report, "model", "changed", "row_count") == [
        (catalog.ACTIVATION_FUNNEL, False, 1),
        ("stg_payments", True, 1),
    ]
    assert get_mart_versions(spark, trial_dir) == dict.fromkeys(MARTS, 0) | {
        catalog.ACTIVATION_FUNNEL: 1
    }
    assert get_mart_versions(spark, production_dir) == versions_before


def test_rebuild_changed_models_rejects_unknown_models_and_production_target(
    spark, empty, target
):
    with pytest.raises(KeyError, match="stg_refunds"):
        rebuild_changed_models(spark, empty, changed=["stg_refunds"])
    with pytest.raises(ValueError, match="production"):
        rebuild_changed_models(spark, empty, target, production=f"{target}/")


def test_full_refresh_overwrites_all_marts(spark, tables, empty, target):
    refresh_marts(spark, tables(**HEALTHY_SOURCES), target)
    counts = collect_as_dict(refresh_marts(spark, empty, target), "model", "row_count")
    assert counts == dict.fromkeys(MARTS, 0) | {catalog.TIME_SPINE: 5479}


def test_tagged_refresh_reads_unselected_marts_from_storage(
    spark, tables, empty, target
):
    initial_report = refresh_marts(
        spark, tables(**HEALTHY_SOURCES), target, at("2026-05-31")
    )
    assert (
        collect_as_dict(initial_report, "model", "row_count")[catalog.ACTIVATION_FUNNEL]
        == 0
    )

    report = refresh_tagged_marts(
        spark, empty, target, ["activation", "risk"], at("2026-06-30")
    )
    refreshed = {catalog.ACTIVATION_FUNNEL: 1, catalog.CHARGEBACK_RATE: 0}
    assert collect_as_dict(report.where("refreshed"), "model", "row_count") == refreshed
    assert collect_as_dict(report, "model", "control_total")[catalog.ORG_SUMMARY] == 16
    assert get_mart_versions(spark, target) == dict.fromkeys(MARTS, 1) | dict.fromkeys(
        refreshed, 2
    )


def test_tagged_refresh_is_noop_when_no_marts_match(spark, empty, target):
    assert refresh_tagged_marts(spark, empty, target, ["payments"]).isEmpty()
    assert not Path(target).exists()


def test_resume_builds_only_pending_marts_of_same_run(spark, tables, target):
    source_dir = tables(**HEALTHY_SOURCES)
    expected = rows(
        refresh_marts(spark, source_dir, target), "model", "row_count", "control_total"
    )
    with failing_write(catalog.CARD_INTERCHANGE):
        refresh_marts(spark, source_dir, target)
    assert mart_table(spark, target, catalog.CARD_INTERCHANGE).read().count() == 1
    with failing_write(catalog.ACTIVATION_FUNNEL):
        resume_refresh(spark, source_dir, target)

    report = resume_refresh(spark, source_dir, target)
    assert collect_as_dict(report, "model", "action") == dict.fromkeys(
        MARTS, "kept"
    ) | {catalog.ACTIVATION_FUNNEL: "built"}
    assert rows(report, "model", "row_count", "control_total") == expected
    assert get_mart_versions(spark, target) == dict.fromkeys(MARTS, 2)

    new_date_report = resume_refresh(spark, source_dir, target, at("2026-07-01"))
    assert collect_as_dict(new_date_report, "model", "action") == dict.fromkeys(
        MARTS, "built"
    )


def test_resume_completes_full_refresh_after_intervening_tagged_refresh(
    spark, tables, target
):
    source_dir = tables(**HEALTHY_SOURCES)
    RefreshRun.start(Warehouse(spark, source_dir), target).build(
        [catalog.MODELS[catalog.ORG_SUMMARY]]
    )
    refresh_tagged_marts(spark, source_dir, target, ["product"])
    report = resume_refresh(spark, source_dir, target)
    assert collect_as_dict(report, "model", "action") == dict.fromkeys(
        MARTS, "built"
    ) | {catalog.ORG_SUMMARY: "kept"}
    assert get_mart_versions(spark, target) == dict.fromkeys(MARTS, 1) | {
        catalog.SUPPORT_LOAD: 2
    }


def test_merge_payments_is_order_independent_and_idempotent(
    spark, awkward, tables, target
):
    feed = read_raw_rows(awkward, "payments")
    random.Random(1).shuffle(feed)
    for batch in (feed[:700], [], feed[1500:], feed[600:1500], feed[:700]):
        merged = merge_payments(spark, tables(payments=batch), target)
    expected = run_sql(render_statement("current_payments"), awkward).rename_columns(
        {"loaded_at": "last_loaded_at"}
    )
    assert_same_results(merged, expected.select(merged.columns))


def test_failed_merge_preserves_previous_state(spark, tables, target):
    merge_payments(spark, tables(payments=[PAYMENT]), target)
    updates_dir = tables(
        payments=[PAYMENT | {"status": "returned", "loaded_at": at("2026-02-01")}]
    )
    with failing_write("current_payments"):
        merge_payments(spark, updates_dir, target)
    assert rows(CurrentPayments(spark, target).read(), "status") == [("completed",)]
    assert rows(merge_payments(spark, updates_dir, target), "status") == [("returned",)]


def test_late_arriving_rows_overwrite_only_affected_month_partitions(
    spark, tables, target
):
    late = {"loaded_at": at("2026-06-01")}
    transactions = [
        SALE,
        SALE | {"created_at": "2026-02-10"},
        SALE | late | {"created_at": "2026-02-11"},
    ]
    transactions += [
        SALE | late | {"processor_id": 99},
        SALE | late | {"created_at": "n/a"},
    ]
    source_dir = tables(**HEALTHY_SOURCES | {"card_transactions": transactions})
    mart = mart_table(spark, target, catalog.CARD_INTERCHANGE)

    refresh_interchange(spark, source_dir, target, loaded_before=at("2026-06-01"))
    january_files = [path for path in mart.read().inputFiles() if "2026-01-01" in path]
    report = refresh_interchange(spark, source_dir, target)
    assert rows(report, "txn_month", "replaced", "txn_count_before", "txn_count") == [
        (None, True, 0, 1),
        (date(2026, 1, 1), False, 1, 1),
        (date(2026, 2, 1), True, 1, 2),
    ]
    assert set(january_files) <= set(mart.read().inputFiles())

    assert refresh_interchange(spark, source_dir, target).where("replaced").isEmpty()
    assert (mart.version(), mart.properties()) == (
        2,
        {"loaded_through": "2026-06-01T00:00:00"},
    )


def test_incremental_refresh_resumes_from_full_build_watermark(spark, tables, target):
    def make_sources(num_months):
        days = [f"2026-0{month}-10" for month in range(1, num_months + 1)]
        return tables(
            **HEALTHY_SOURCES
            | {
                "card_transactions": [
                    SALE | {"created_at": d, "loaded_at": at(d)} for d in days
                ]
            }
        )

    refresh_interchange(spark, make_sources(1), target)
    mart_card_interchange_by_processor_month(spark, make_sources(2), target)
    assert (
        refresh_interchange(spark, make_sources(2), target).where("replaced").isEmpty()
    )
    mart_card_interchange_by_processor_month(spark, make_sources(3), target)
    assert rows(
        refresh_interchange(spark, make_sources(4), target),
        "txn_month",
        "replaced",
        "txn_count",
    ) == [(date(2026, month, 1), month == 4, 1) for month in (1, 2, 3, 4)]


def test_incremental_refresh_matches_full_build_after_rebuild_and_failed_write(
    spark, awkward, tables, target
):
    expected = run_sql(render_statement(catalog.CARD_INTERCHANGE), awkward)
    mart = mart_table(spark, target, catalog.CARD_INTERCHANGE)
    refresh_interchange(spark, awkward, target, loaded_before=at("2020-01-01"))
    loaded_txns = [
        txn
        for txn in read_raw_rows(awkward, "card_transactions")
        if txn["loaded_at"] < at("2024-11-01")
    ]
    dimensions = {
        table: read_raw_rows(awkward, table) for table in ("organizations", "lookups")
    }
    mart_card_interchange_by_processor_month(
        spark, tables(card_transactions=loaded_txns, **dimensions), target
    )
    refresh_interchange(spark, awkward, target, loaded_before=at("2025-03-01"))
    with failing_write(catalog.CARD_INTERCHANGE):
        refresh_interchange(spark, awkward, target, loaded_before=at("2026-09-01"))
    report = refresh_interchange(spark, awkward, target)
    assert_same_results(mart.read(), expected)
    assert report.agg(F.sum("mart_rows")).first()[0] == expected.num_rows
