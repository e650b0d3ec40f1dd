"""Split the fact feeds into clean rows, which pass their error-severity checks, and quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import STAGING, get_models_by_tag
from tillmark.concurrency import run_concurrently
from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup
from tillmark.operators.picks import number_duplicates
from tillmark.quality.checks import ERROR, AcceptedValues, NotNull
from tillmark.quality.suites import get_checks_for
from tillmark.sources.reader import Source, Sources, open_sources
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import resolve_target

FEEDS = (
    "card_transactions",
    "payments",
    "chargebacks",
    "kyc_kyb_check_steps",
    "sanctions_screenings",
)
# Feeds that can redeliver an id with updated values. In other feeds, a repeated id is always an exact duplicate.
VERSIONED_FEEDS = ("payments",)

CLEAN = "clean"


class ValidatedFeed:
    """A feed's clean and quarantined rows, stored under `screened/<feed>` in a target directory.

    Both come from a single write partitioned by `reason`, so the feed is shuffled and written once,
    all files have the raw schema, and a rerun replaces both atomically.
    """

    def __init__(self, spark: SparkSession, target: str, feed: str):
        self.feed = feed
        self._table = StoredTable(
            spark, f"{target}/screened/{feed}", TableLayout("reason")
        )

    def replace(self, raw_df: DataFrame) -> None:
        self._table.replace(with_quarantine_reason(raw_df, self.feed))

    def clean(self) -> DataFrame:
        """Return the valid rows, with the raw schema. Their ids are unique."""
        return self._table.read().where(F.col("reason") == CLEAN).drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their original values and a `reason` column."""
        return self._table.read().where(F.col("reason") != CLEAN)


def with_quarantine_reason(raw_df: DataFrame, feed: str) -> DataFrame:
    """Add a `reason` column holding the first quarantine reason that applies to each row, or `clean`.

    In order, the reasons are `repeat` for duplicates after the first, `superseded` for older versions,
    then `missing_amount` and `unexpected_value` for failed error-severity checks. Older versions stay
    superseded even if the latest version is invalid.
    """
    df = number_duplicates(raw_df, "_copy")
    reasons = [F.when(F.col("_copy") > 1, "repeat")]
    if feed in VERSIONED_FEEDS:
        df = join_lookup(
            df, raw_df.groupBy("id").agg(F.max("loaded_at").alias("_newest")), ["id"]
        )
        reasons.append(F.when(F.col("loaded_at") < F.col("_newest"), "superseded"))
    return df.select(
        *raw_df.columns,
        F.coalesce(*reasons, *_check_failure_reasons(feed), F.lit(CLEAN)).alias(
            "reason"
        ),
    )


def validate_feeds(
    spark: SparkSession, sources: Sources, target: str
) -> list[ValidatedFeed]:
    """Validate all five feeds and overwrite their clean and quarantined rows."""
    validated_feeds = [ValidatedFeed(spark, target, feed) for feed in FEEDS]
    run_concurrently(
        spark, lambda table: table.replace(sources.read(table.feed)), validated_feeds
    )
    return validated_feeds


def with_clean_feeds(sources: Sources, target: str) -> Sources:
    """Return `sources` with the five raw feeds replaced by the clean rows stored in `target`.

    Any job accepts the result as its source, so deduplication runs once instead of in every report.
    """
    return sources.with_deduplicated(
        {feed: ValidatedFeed(sources.spark, target, feed).clean() for feed in FEEDS}
    )


def quarantine_bad_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each feed's clean and quarantined rows, and count the quarantined rows by id and reason."""
    validated_feeds = validate_feeds(
        spark, open_sources(spark, source), resolve_target(spark, target)
    )
    quarantined_df = union_all(
        table.quarantined().select(
            F.lit(table.feed).alias("table_name"), "id", "reason"
        )
        for table in validated_feeds
    )
    return quarantined_df.groupBy("table_name", "id", "reason").agg(
        F.count("*").alias("row_count")
    )


def _check_failure_reasons(feed: str) -> list[Column]:
    """Build quarantine reason expressions from the error-severity checks on the feed and its staging model."""
    staging_models = [
        model.name for model in get_models_by_tag(STAGING) if feed in model.inputs
    ]
    error_checks = [
        check
        for check in get_checks_for([feed, *staging_models])
        if check.severity == ERROR
    ]
    amount_checks = [
        check
        for check in error_checks
        if isinstance(check, NotNull) and check.column == "amount_usd"
    ]
    value_checks = [
        check for check in error_checks if isinstance(check, AcceptedValues)
    ]
    return [
        *[F.when(check.suspect(), "missing_amount") for check in amount_checks],
        *[F.when(check.suspect(), "unexpected_value") for check in value_checks],
    ]
