"""Detect card testing: bursts of declined sales at one merchant.

Spark's session windows require a watermark, and a late-arriving decline may extend a burst or merge two.
Declines are therefore stored in an append-only table sorted by day and merchant, and each batch
recomputes bursts only for the merchants and time ranges it can affect.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.functions.amounts import exact_sum, sum_or_zero
from tillmark.functions.dates import (
    elapsed,
    timestamp_literal,
    period_start,
    elapsed_whole_units,
)
from tillmark.operators.joins import join_lookup
from tillmark.operators.picks import deduplicate
from tillmark.staging.transactions import stage_card_transactions
from tillmark.storage.pruning import build_pruning_predicate
from tillmark.storage.tables import TableLayout, StoredTable, get_partition_values
from tillmark.storage.workspace import checkpoint, resolve_target
from tillmark.streaming.ledger import Ledger
from tillmark.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

_DECLINE_COLUMNS = (
    "card_transaction_id",
    "org_id",
    "created_at",
    "card_last4",
    "amount_usd",
)
_BURST_SCHEMA = (
    "org_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "decline_count bigint, distinct_cards bigint, attempted_usd double, month date"
)


@dataclass(frozen=True)
class BurstRule:
    """A burst is at least `min_declines` declines, each less than `gap_minutes` after the previous one."""

    min_declines: int = 5
    gap_minutes: int = 10


def stream_decline_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    rule: BurstRule = BurstRule(),
) -> DataFrame:
    """Maintain a table with one row per burst of declined sales, including ongoing bursts."""
    decline_stream = (
        stage_card_transactions(pace.read(spark, source, "card_transactions"))
        .where("is_sale AND is_declined AND org_id IS NOT NULL")
        .select(
            *_DECLINE_COLUMNS,
            F.col("txn_month").alias("month"),
            F.unix_date("txn_date").alias("day"),
        )
    )
    target = resolve_target(spark, target)
    declines_table = Ledger(
        decline_stream,
        f"{target}/decline_ledger",
        "day",
        "org_id",
        "card_transaction_id",
    )
    bursts_table = StoredTable(
        spark,
        f"{target}/decline_bursts",
        TableLayout("month", ("org_id",), "started_at"),
    )
    bursts_table.create_if_missing(StructType.fromDDL(_BURST_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_declines_df = declines_table.add(
            deduplicate(batch_df, "card_transaction_id").where("month IS NOT NULL"),
            batch_id,
        )
        if new_declines_df.inputFiles():
            _update_bursts(bursts_table, declines_table, new_declines_df, rule)

    run_stream(decline_stream, bursts_table, process_batch, pace)
    return bursts_table.read().drop("month")


def find_bursts(declines_df: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Deduplicate and sessionize declines, and return the sessions that qualify as bursts.

    Declines in the same `gap_minutes` time slot always share a session, so the window sorts slots instead of
    declines. Each merchant's window has at most one row per slot, regardless of its decline volume.
    """
    minute_index = elapsed_whole_units(
        timestamp_literal(date.min), "created_at", "minute"
    )
    card_totals_df = checkpoint(
        deduplicate(declines_df.select(*_DECLINE_COLUMNS), "card_transaction_id")
        .groupBy(
            "org_id",
            F.floor(minute_index / rule.gap_minutes).alias("slot"),
            "card_last4",
        )
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.count("*").alias("declines"),
            exact_sum("amount_usd").alias("amount"),
        )
    )
    slot_window = Window.partitionBy("org_id").orderBy("slot")
    sessions_df = (
        card_totals_df.groupBy("org_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "after_pause",
            elapsed(F.lag("last").over(slot_window), "first", "minute")
            >= rule.gap_minutes,
        )
        .select(
            "org_id", "slot", F.count_if("after_pause").over(slot_window).alias("run")
        )
    )
    return (
        join_lookup(card_totals_df, sessions_df, ["org_id", "slot"])
        .groupBy("org_id", "run")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("declines").alias("decline_count"),
            F.count_distinct("card_last4").alias("distinct_cards"),
            sum_or_zero("amount").alias("attempted_usd"),
        )
        .where(F.col("decline_count") >= rule.min_declines)
        .drop("run")
    )


def _update_bursts(
    bursts_table: StoredTable,
    declines_table: Ledger,
    new_declines_df: DataFrame,
    rule: BurstRule,
) -> None:
    """Recompute affected bursts and overwrite only their partitions. Bursts are partitioned by end month."""
    earliest_month = new_declines_df.agg(
        period_start(F.min("created_at") - _burst_search_interval(rule), "month")
    ).first()[0]
    candidate_months = [
        month
        for month in map(date.fromisoformat, bursts_table.partitions())
        if month >= earliest_month
    ]
    existing_bursts_df = bursts_table.read(candidate_months).where(
        build_pruning_predicate(new_declines_df, "org_id")
    )
    time_ranges_df = checkpoint(
        _get_affected_time_ranges(new_declines_df, existing_bursts_df, rule)
    )

    exploded_dates = F.explode(
        F.sequence(period_start("low", "day"), period_start("high", "day"))
    )
    dates_df = time_ranges_df.select(exploded_dates.alias("date"))
    days_df = dates_df.distinct().select(
        F.unix_date("date").alias("day"), period_start("date", "month").alias("month")
    )
    declines_df = declines_table.read(
        get_partition_values(days_df, "month"), day=days_df, org_id=time_ranges_df
    )
    in_range_df = join_lookup(declines_df, time_ranges_df, ["org_id"]).where(
        "created_at BETWEEN low AND high"
    )
    recomputed_df = checkpoint(
        find_bursts(in_range_df, rule).withColumn(
            "month", period_start("ended_at", "month")
        )
    )

    is_outdated = F.expr("(started_at BETWEEN low AND high) IS TRUE")
    outdated_df = join_lookup(existing_bursts_df, time_ranges_df, ["org_id"]).where(
        is_outdated
    )
    affected_months = get_partition_values(
        recomputed_df.select("month").union(outdated_df.select("month")), "month"
    )
    if affected_months:
        unaffected_df = (
            join_lookup(
                bursts_table.read(affected_months), time_ranges_df, ["org_id"], "left"
            )
            .where(~is_outdated)
            .drop("low", "high")
        )
        bursts_table.replace_periods(
            unaffected_df.unionByName(recomputed_df), affected_months
        )


def _burst_search_interval(rule: BurstRule) -> Column:
    return F.make_dt_interval(mins=F.lit(rule.min_declines * rule.gap_minutes))


def _get_affected_time_ranges(
    batch_df: DataFrame, existing_bursts_df: DataFrame, rule: BurstRule
) -> DataFrame:
    """Return the time range (`low` to `high`) in which bursts can change for each merchant in the batch.

    A session too short to be stored as a burst falls within `min_declines * gap_minutes` of any decline that
    extends it. Longer sessions are already stored, so the range is widened to fully cover those it overlaps.
    """
    search_interval = _burst_search_interval(rule)
    search_ranges_df = batch_df.groupBy("org_id").agg(
        (F.min("created_at") - search_interval).alias("low"),
        (F.max("created_at") + search_interval).alias("high"),
    )
    overlapping_df = join_lookup(
        existing_bursts_df, search_ranges_df, ["org_id"]
    ).where("ended_at >= low AND started_at <= high")
    return (
        search_ranges_df.union(
            overlapping_df.select("org_id", "started_at", "ended_at")
        )
        .groupBy("org_id")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
