"""Tests for stored marts: storage layout, catalog views, audits, build comparisons and exports."""

from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_results,
    at,
    append_raw_file,
    collect_as_dict,
    rows,
)
from tillmark import catalog
from tillmark.config import DEFAULT_AS_OF
from tillmark.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from tillmark.marts.tables import mart_table
from tillmark.metrics.dashboards import metrics_campaign
from tillmark.metrics.definitions import METRIC_SETS
from tillmark.metrics.scorecard import export_metric_scorecard
from tillmark.plans.exports import export_card_transactions, export_health_snapshots
from tillmark.plans.publication import publish_sql_catalog
from tillmark.plans.refresh import refresh_marts, refresh_tagged_marts
from tillmark.quality.findings import (
    check_chargeback_ramp,
    check_cohort_churn_lift,
    quality_report_marts,
)
from tillmark.quality.stored import (
    audit_history,
    audit_stored_marts,
    compare_mart_builds,
    mart_differences,
)
from tillmark.reports.finance.card_volume import (
    interchange_mix_shift,
    interchange_pooled_subtotals,
)
from tillmark.reports.growth.activation import activation_cohort_conversion
from tillmark.reports.revenue.health import mrr_at_risk
from tillmark.reports.revenue.subscriptions import grandfathered_overage
from tillmark.sources.reader import Sources
from tillmark.staging.views import publish_persistent_views
from tillmark.warehouse import Warehouse

MARTS = [model.name for model in catalog.get_models_by_tag(catalog.MART)]

# The partition column and the sort order that readers rely on.
LAYOUTS = {
    catalog.ORG_SUMMARY: (
        "org_created_month",
        ["account_status", "plan_tier", "partner_short_code"],
    ),
    catalog.ACTIVATION_FUNNEL: (
        None,
        ["partner_short_code", "signup_source", "plan_tier"],
    ),
    catalog.CARD_INTERCHANGE: ("txn_month", ["processor_name", "mcc_category"]),
    catalog.CHARGEBACK_RATE: ("txn_month", ["industry_name"]),
    catalog.SUPPORT_LOAD: ("ticket_week", ["feature_area", "category"]),
    catalog.CAMPAIGN_CHURN: (None, []),
}


@pytest.fixture(scope="module")
def production(spark, awkward, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("production"))
    refresh_marts(spark, awkward, target)
    return target


def assert_storage_layout(df, partition_by, sorted_by):
    files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
    assert {path.parent.name.partition("=")[0] for path in files} == {
        partition_by or "write"
    }
    if partition_by:
        assert (
            len({path.parent for path in files})
            == df.select(partition_by).distinct().count()
            > 1
        )
    for path in files:
        records = pq.ParquetFile(path).read(sorted_by).to_pylist()
        sort_keys = [
            [(record[name] is not None, record[name]) for name in sorted_by]
            for record in records
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", LAYOUTS)
def test_mart_is_partitioned_and_sorted(spark, production, name):
    assert_storage_layout(mart_table(spark, production, name).read(), *LAYOUTS[name])


def test_exports_are_partitioned_and_sorted(spark, awkward):
    assert_storage_layout(
        export_card_transactions(spark, awkward),
        "txn_month",
        ["org_id", "card_transaction_id"],
    )
    assert_storage_layout(
        export_health_snapshots(spark, awkward), None, ["org_id", "score_date"]
    )


def test_clustered_export_files_have_non_overlapping_key_ranges(
    spark, awkward, as_if_large
):
    paths = [
        path.removeprefix("file://")
        for path in export_health_snapshots(spark, awkward).inputFiles()
    ]
    orgs = [
        org
        for file in sorted(
            pq.ParquetFile(path).read()["org_id"].to_pylist() for path in paths
        )
        for org in file
    ]
    assert len(paths) > 1 and orgs == sorted(orgs)


@pytest.mark.parametrize(
    "job",
    [
        check_cohort_churn_lift,
        check_chargeback_ramp,
        metrics_campaign,
        interchange_pooled_subtotals,
        interchange_mix_shift,
        activation_cohort_conversion,
    ],
    ids=lambda job: job.__name__,
)
def test_report_on_stored_mart_does_not_read_source(spark, awkward, production, job):
    assert_same_results(job(spark, "/no/such/source", production), job(spark, awkward))


@pytest.mark.parametrize(
    "job", [mrr_at_risk, grandfathered_overage], ids=lambda job: job.__name__
)
def test_report_reuses_stored_org_summary(spark, awkward, production, job):
    assert not any(
        "organizations" in path for path in job(spark, awkward, production).inputFiles()
    )


def test_checks_and_audits_report_bad_load_and_missing_table(spark, production, target):
    for name in set(MARTS) - {
        catalog.ACTIVATION_FUNNEL,
        catalog.SUPPORT_LOAD,
        catalog.TIME_SPINE,
    }:
        mart_table(spark, target, name).replace(
            mart_table(spark, production, name).read()
        )
    first_audit = audit_stored_marts(spark, target)
    assert (
        rows(first_audit.where("status = 'missing'"), "table_name", "failures")
        == [(catalog.ACTIVATION_FUNNEL, None)] * 2
    )

    summary = mart_table(spark, target, catalog.ORG_SUMMARY)
    row_count = summary.read().count()
    summary.append(summary.read().where("health_score IS NOT NULL").limit(3))
    funnel = mart_table(spark, production, catalog.ACTIVATION_FUNNEL).read()
    mart_table(spark, target, catalog.ACTIVATION_FUNNEL).replace(funnel.limit(0))
    second_audit = audit_stored_marts(spark, target)
    assert rows(second_audit.where("regressed")) == [
        (
            2,
            catalog.ORG_SUMMARY,
            "org_id",
            "unique",
            "error",
            row_count + 3,
            3,
            "error",
            0,
            True,
        )
    ]
    assert_same_results(
        audit_history(spark, target).read(), first_audit.union(second_audit)
    )
    report = quality_report_marts(spark, "/no/such/source", target)
    assert_same_results(report, second_audit.select(*report.columns))
    assert summary.version() == 2


def test_comparison_finds_added_removed_changed_and_ambiguous_rows(
    spark, production, tmp_path, target
):
    development = str(tmp_path / "development")
    for name in LAYOUTS:
        mart_table(spark, development, name).replace(
            mart_table(spark, production, name).read()
        )
    summary = mart_table(spark, development, catalog.ORG_SUMMARY)
    removed_id, duplicated_id, renamed_id, mrr_changed_id, *unchanged_ids = (
        org for (org,) in rows(summary.read(), "org_id")
    )
    changes = {
        "org_id": F.expr(f"if(org_id = {removed_id}, NULL, org_id)"),
        "display_name": F.expr(f"if(org_id = {renamed_id}, NULL, display_name)"),
        "mrr_usd": F.expr(f"mrr_usd + if(org_id = {mrr_changed_id}, 0.01, 1e-10)"),
    }
    summary.replace(
        summary.read()
        .withColumns(changes)
        .union(summary.read().where(f"org_id = {duplicated_id}"))
    )

    report = compare_mart_builds(spark, production, development, target)
    assert rows(report.where("changed_values > 0")) == [
        (catalog.ORG_SUMMARY, column, len(unchanged_ids) + 2, 1, 1, 1, 1)
        for column in ("display_name", "mrr_usd")
    ]
    assert report.count() == sum(
        len(mart_table(spark, production, name).read().columns) for name in LAYOUTS
    )
    diff_df = (
        mart_differences(spark, target)
        .read()
        .where(F.col("model") == catalog.ORG_SUMMARY)
    )
    assert rows(diff_df, "row_key", "change", "changed_columns") == [
        (f'{{"org_id":{removed_id}}}', "removed", None),
        (f'{{"org_id":{duplicated_id}}}', "ambiguous", None),
        (f'{{"org_id":{renamed_id}}}', "changed", ["display_name"]),
        (f'{{"org_id":{mrr_changed_id}}}', "changed", ["mrr_usd"]),
        ('{"org_id":null}', "added", None),
    ]
    with pytest.raises(ValueError, match="apart"):
        compare_mart_builds(spark, production, development, development)


def test_scorecard_has_every_metric_by_month_with_prior_period_values(
    spark, production
):
    expected = {}
    for metric_set in METRIC_SETS:
        rows_by_month = defaultdict(list)
        for row in mart_table(spark, production, metric_set.mart).read().collect():
            rows_by_month[
                row[metric_set.time_column]
                and row[metric_set.time_column].replace(day=1)
            ].append(row)
        for name, metric in metric_set.metrics.items():
            for month, month_rows in rows_by_month.items():
                values = [
                    row[metric.column]
                    for row in month_rows
                    if row[metric.column] is not None
                ]
                aggregate = (
                    sum(values) / (len(values) if name.startswith("avg_") else 1)
                    if values
                    else None
                )
                expected[name, month] = (
                    len(values) if name == "org_count" else aggregate
                )

    def get_prior_value(name, month, lag_months):
        month_index = month and month.year * 12 + month.month - 1 - lag_months
        return month and expected.get(
            (name, date(month_index // 12, month_index % 12 + 1, 1))
        )

    scorecard = export_metric_scorecard(spark, production)
    actual = rows(
        scorecard,
        "metric",
        "metric_time",
        "value",
        "previous_month_value",
        "previous_year_value",
    )
    assert len(actual) == len(expected)
    for name, month, *values in actual:
        expected_values = [
            expected[name, month],
            get_prior_value(name, month, 1),
            get_prior_value(name, month, 12),
        ]
        assert values == pytest.approx(expected_values, abs=1e-9)
    assert (
        len(set(rows(scorecard, "metric", "label")))
        == len(set(rows(scorecard.where("label <> ''"), "label")))
        == 25
    )


def test_persistent_staging_views_match_models_in_new_session(spark, awkward):
    publish_persistent_views(
        Sources.in_folder(spark, awkward), "lasting", DEFAULT_AS_OF
    )
    new_session = spark.newSession()
    warehouse = Warehouse(spark, awkward)
    for model in catalog.get_models_by_tag(catalog.STAGING):
        assert_same_results(
            new_session.table(f"lasting.{model.name}"),
            warehouse[model.name].drop("loaded_at"),
        )
    assert set(COLUMN_DESCRIPTIONS) <= {
        column for name in catalog.MODELS for column in warehouse[name].columns
    }


def test_published_views_are_documented_and_stay_current(
    spark, empty, tmp_path, target
):
    source = tmp_path / "source"
    for path in Path(empty).iterdir():
        append_raw_file(source, path.stem, [])
    created_at = datetime.now(UTC).replace(tzinfo=None) - timedelta(days=40)
    append_raw_file(
        source, "organizations", [{"display_name": "Acme", "created_at": created_at}]
    )
    views = collect_as_dict(
        publish_sql_catalog(spark, str(source), target, "typed", "built"),
        "model",
        "view_name",
    )

    new_session = spark.newSession()
    assert {
        model: new_session.catalog.getTable(view).description
        for model, view in views.items()
    } == MODEL_DESCRIPTIONS
    assert rows(new_session.table("typed.stg_organizations"), "days_as_customer") == [
        (40,)
    ]
    assert new_session.table("built.mart_activation_funnel").count() == 1

    append_raw_file(
        source,
        "organizations",
        [{"id": 2, "display_name": "Bolt", "created_at": at("2026-01-01")}],
    )
    assert (
        new_session.table("typed.stg_organizations").count(),
        new_session.table("built.mart_org_summary").count(),
    ) == (2, 1)
    refresh_tagged_marts(spark, empty, target, ["acquisition"])
    assert new_session.table("built.mart_org_summary").isEmpty()
    assert (
        new_session.catalog.listColumns("built.mart_org_summary")[0].description
        == COLUMN_DESCRIPTIONS["org_id"]
    )
