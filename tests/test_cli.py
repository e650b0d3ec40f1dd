from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import at, rows
from tillmark.cli import build_parser, main
from tillmark.jobs import all_jobs


def test_help_lists_every_job_with_description():
    help_text = build_parser(all_jobs()).format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_passes_options_to_job_and_settings(spark, tables, target):
    source_dir = tables(
        organizations=[{"created_at": at("2026-01-01"), "signup_campaign_id": 5}]
    )
    options = [
        "--as-of",
        "2026-01-11",
        "--bad-fit-campaign-id",
        "5",
        "--output",
        target,
    ]
    assert main(["stg_organizations", "--source", source_dir, *options]) == 0
    assert rows(
        spark.read.parquet(target), "days_as_customer", "is_bad_fit_campaign_org"
    ) == [(10, True)]


def test_as_of_defaults_to_current_time(spark, tables, target):
    source_dir = tables(
        organizations=[
            {"created_at": datetime.now(UTC).replace(tzinfo=None) - timedelta(days=3)}
        ]
    )
    assert main(["stg_organizations", "--source", source_dir, "--output", target]) == 0
    assert rows(spark.read.parquet(target), "days_as_customer") == [(3,)]


def test_stored_mart_job_requires_no_source_and_fails_on_missing_marts(spark, target):
    assert main(["audit_stored_marts", "--target", target]) == 1


def test_prints_metric_query_results(spark, tables, capsys):
    source_dir = tables(
        support_tickets=[
            {"priority": "high", "channel": "chat"},
            {"priority": "low", "channel": "email"},
        ]
    )
    query_args = [
        "--metrics",
        "total_support_tickets",
        "--group-by",
        "channel",
        "--where",
        '{"priority": "high"}',
    ]
    assert main(["query_metrics", "--source", source_dir, *query_args]) == 0
    stdout = capsys.readouterr().out
    assert "chat" in stdout and "email" not in stdout


def test_failed_error_severity_check_returns_nonzero_exit_code(spark, tables):
    assert (
        main(
            [
                "quality_report_sources",
                "--source",
                tables(invoices=[{"status": "lost"}]),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "quality_report_sources",
                "--source",
                tables(invoices=[{"id": 1}, {"id": 1}]),
            ]
        )
        == 1
    )


def test_publishes_stored_marts_as_catalog_tables(spark, tables, target):
    source_dir = tables(marketing_campaigns=[{"name": "Spring"}])
    options = ["--source", source_dir, "--target", target, "--publish-to", "analytics"]
    assert main(["mart_campaign_cohort_churn", *options]) == 0
    assert rows(
        spark.table("analytics.mart_campaign_cohort_churn"), "campaign_name"
    ) == [("Spring",)]


def test_missing_required_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["refresh_tagged_marts", "--source", "raw", "--target", "marts"])
    assert "--tags" in capsys.readouterr().err
