"""Streaming detection of payments that have been in flight for too long."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import elapsed, timestamp_literal, elapsed_whole_units
from tillmark.operators.picks import latest_version
from tillmark.staging.transactions import stage_payments
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import checkpoint, resolve_target
from tillmark.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

IN_FLIGHT_STATUSES = ("initiated", "processing")

_STATE_COLUMNS = ("payment_id", "org_id", "status", "amount_usd", "initiated_at")


def stream_stuck_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    after_hours: int = 120,
) -> DataFrame:
    """Maintain a table of payments in flight for more than `after_hours` as of the latest load.

    A payment can become stuck as load time advances, even if it receives no updates. All in-flight
    payments are therefore stored in a table, and each batch recomputes the result from that table alone.
    Settled payments remain only in the state store, which prevents a stale version from reopening them.
    """
    target = resolve_target(spark, target)
    in_flight_table = StoredTable(spark, f"{target}/payments_under_way")
    stuck_table = StoredTable(spark, f"{target}/stuck_payments")

    def find_stuck_payments(as_of: datetime) -> DataFrame:
        stuck_df = in_flight_table.read().where(
            elapsed("initiated_at", timestamp_literal(as_of), "hour") > after_hours
        )
        return stuck_df.withColumn(
            "hours_open",
            elapsed_whole_units("initiated_at", timestamp_literal(as_of), "hour"),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changes_df = checkpoint(batch_df)
        previous_as_of = datetime.fromisoformat(
            in_flight_table.properties().get("clock", datetime.min.isoformat())
        )
        as_of = max(
            previous_as_of,
            changes_df.agg(F.max("loaded_at")).first()[0] or previous_as_of,
        )
        unchanged_df = in_flight_table.read().join(
            changes_df, "payment_id", "left_anti"
        )
        in_flight_df = changes_df.where(
            F.col("status").isin(*IN_FLIGHT_STATUSES)
        ).select(*_STATE_COLUMNS)
        in_flight_table.replace(
            unchanged_df.unionByName(in_flight_df).hint("rebalance"),
            clock=as_of.isoformat(),
        )
        stuck_table.replace(find_stuck_payments(as_of))

    versions_df = stage_payments(pace.read(spark, source, "payments")).select(
        *_STATE_COLUMNS, "loaded_at"
    )
    in_flight_table.create_if_missing(versions_df.select(*_STATE_COLUMNS).schema)
    stuck_table.create_if_missing(find_stuck_payments(datetime.min).schema)
    run_stream(
        latest_version(versions_df, "payment_id", "loaded_at"),
        stuck_table,
        process_batch,
        pace,
    )
    return stuck_table.read()
