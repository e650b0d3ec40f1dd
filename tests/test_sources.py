from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_results, at, rows
from tillmark.marts.tables import mart_chargeback_rate_by_industry_month
from tillmark.quality.audits import source_scan
from tillmark.sources.conform import SchemaError
from tillmark.sources.reader import Sources
from tillmark.sources.schemas import SOURCE_COLUMNS
from tillmark.warehouse import Warehouse


def test_all_sources_are_declared():
    assert len(SOURCE_COLUMNS) == 23


def test_schema_error_reports_missing_columns(spark, empty):
    payments_df = (
        Sources.in_folder(spark, empty).read("payments").drop("memo", "status")
    )
    with pytest.raises(SchemaError, match="payments lacks .* status, memo"):
        Sources.from_frames(spark, {"payments": payments_df}).read("payments")


def test_schema_error_reports_incompatible_column_type(spark, empty):
    payments_df = (
        Sources.in_folder(spark, empty)
        .read("payments")
        .withColumn("amount", F.lit("12"))
    )
    with pytest.raises(SchemaError, match="amount of source payments is string"):
        Sources.from_frames(spark, {"payments": payments_df}).read("payments")


def test_read_drops_extra_columns_and_preserves_malformed_strings(spark, tables):
    raw_df = spark.read.parquet(
        f"{tables(payments=[{'completed_at': ' n/a '}])}/payments.parquet"
    )
    conformed_df = Sources.from_frames(
        spark, {"payments": raw_df.withColumn("extra", F.lit(1))}
    ).read("payments")
    assert conformed_df.columns == list(SOURCE_COLUMNS["payments"])
    assert rows(conformed_df, "completed_at") == [(" n/a ",)]


def test_string_columns_accept_already_typed_input(spark, tables):
    raw_df = Sources.in_folder(spark, tables(payments=[{}])).read("payments")
    typed_df = raw_df.withColumns(
        {
            "id": F.lit(1).cast("int"),
            "processor_id": F.lit(12.7),
            "third_party_fee_amount": F.lit(1.5),
            "completed_at": F.expr("timestamp'2025-03-09 02:30:00Z'"),
            "failed_at": F.lit(date(2025, 3, 9)),
        }
    )
    staged_df = Warehouse(spark, Sources.from_frames(spark, {"payments": typed_df}))[
        "stg_payments"
    ]
    assert (
        staged_df.dtypes
        == Warehouse(spark, Sources.from_frames(spark, {"payments": raw_df}))[
            "stg_payments"
        ].dtypes
    )
    assert rows(
        staged_df, "processor_id", "third_party_fee_amount", "completed_at", "failed_at"
    ) == [(13, 1.5, at("2025-03-09 02:30"), at("2025-03-09"))]


def test_shared_table_is_filtered_by_exact_source_name(spark, tables):
    source_dir = tables(
        users=[{"id": 5}, {"id": 5}, {"id": 8}],
        org_records=[{"id": 9, "source_name": "Users"}],
    )
    assert rows(source_scan(spark, source_dir).where("row_count > 0")) == [
        ("users", 3, 2, 5, 8)
    ]


def test_rejects_unknown_source(spark, empty):
    with pytest.raises(KeyError, match="refunds"):
        Sources.in_folder(spark, empty).read("refunds")


def test_catalog_with_one_table_per_source_produces_same_mart_as_files(spark, awkward):
    file_sources = Sources.in_folder(spark, awkward)
    spark.sql("CREATE DATABASE raw")
    for name in ("card_transactions", "chargebacks", "organizations", "industries"):
        file_sources.read(name).write.saveAsTable(f"raw.{name}")
    actual_df = mart_chargeback_rate_by_industry_month(
        spark, Sources.in_catalog(spark, "raw", shared_tables=False)
    )
    assert_same_results(
        actual_df, mart_chargeback_rate_by_industry_month(spark, file_sources)
    )


def test_reads_orc_files(spark, awkward, tmp_path):
    chargebacks_df = Sources.in_folder(spark, awkward).read("chargebacks")
    chargebacks_df.write.orc(str(tmp_path / "chargebacks.orc"))
    assert_same_results(
        Sources.in_folder(spark, str(tmp_path), "orc").read("chargebacks"),
        chargebacks_df,
    )
