"""Maintain a table of the latest version of each payment using incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.frames import create_local_df
from tillmark.sources.reader import Source, open_sources
from tillmark.sources.schemas import stored_schema
from tillmark.staging.transactions import stage_payments
from tillmark.storage.merge import KeyedTable
from tillmark.storage.workspace import checkpoint

_STATE_COLUMNS = (
    "org_id",
    "direction",
    "status",
    "amount_usd",
    "initiated_at",
    "completed_at",
)


class CurrentPayments:
    """The `current_payments` table in a target directory.

    The table is range-partitioned by ID, so a merge reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, target: str):
        empty_df = create_local_df(spark, [], stored_schema("payments").toDDL())
        self._table = KeyedTable(
            _versions(empty_df), f"{target}/current_payments", "payment_id"
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert raw payment rows. The merge is idempotent and independent of batch order and boundaries."""
        self._table.merge(checkpoint(_newest(_versions(batch_df))), combine=_newest)

    def read(self) -> DataFrame:
        return self._table.read()


def merge_payments(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Upsert the payments from `source`, typically one daily batch, and return the stored table."""
    payments = CurrentPayments(spark, target)
    payments.merge(open_sources(spark, source).read("payments"))
    return payments.read()


def _versions(raw_df: DataFrame) -> DataFrame:
    load_time_exprs = ("loaded_at AS first_loaded_at", "loaded_at AS last_loaded_at")
    return stage_payments(raw_df).selectExpr(
        "payment_id", *_STATE_COLUMNS, *load_time_exprs
    )


def _newest(versions: DataFrame) -> DataFrame:
    """Return the latest loaded version of each payment, preserving nulls, with its first and last load times."""
    return versions.groupBy("payment_id").agg(
        *[F.max_by(name, "last_loaded_at").alias(name) for name in _STATE_COLUMNS],
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
