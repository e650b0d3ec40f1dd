"""Discover support ticket topics within each feature area and track their weekly trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.text import phrases, words
from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup, join_lookup_salted
from tillmark.operators.series import trailing_days_window
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint, materialize
from tillmark.warehouse import Warehouse

BASELINE_WEEKS = 8

# Minimum ratio of a topic's rate in its primary area to its rate across the other areas.
_MIN_LIFT = 4
# A bigram is a collocation if it accounts for at least this fraction of its rarer word's occurrences.
_MIN_COHESION = 0.5
# A surge is at least this many Poisson standard deviations above the baseline.
_SURGE_THRESHOLD = 4


def ticket_topic_discovery(
    spark: SparkSession, source: Source, min_tickets: int = 5
) -> DataFrame:
    """Count weekly tickets per discovered topic, labelled `emerging`, `surging`, `recurring` or `occasional`.

    A topic is a unigram or bigram collocation that is distinctive of one feature area, such as "credit
    note". Greetings and generic complaints occur in all areas, so they are excluded without a stop word list.
    Every dated ticket is counted once; unmatched tickets keep their area and get a null topic.

    `emerging` is a surge in a topic's first weeks and `surging` is a later one. A topic is `recurring`
    if it appeared in at least half of the baseline weeks.
    """
    tickets = materialize(
        Warehouse(spark, source)["stg_support_tickets"]
        .withColumn("words", words("subject"))
        .select(
            "ticket_id",
            "org_id",
            "ticket_week",
            "is_negative",
            F.nullif(F.lower(F.trim("feature_area")), F.lit("")).alias("area"),
            phrases("words").alias("phrases"),
        )
    )
    weekly = (
        assign_topics(
            tickets.where("ticket_week IS NOT NULL"),
            discover_topics(tickets, min_tickets),
        )
        .groupBy("feature_area", "topic", "ticket_week")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_distinct("org_id").alias("org_count"),
            F.count_if("is_negative").alias("negative_count"),
            F.min("ticket_id").alias("example_ticket_id"),
        )
    )
    return _with_trend(weekly, min_tickets)


def discover_topics(tickets: DataFrame, min_tickets: int) -> DataFrame:
    """Return the phrases that are distinctive of one feature area, as `(phrase, home_area, home_tickets)`."""
    labelled = tickets.where("area IS NOT NULL")
    area_sizes = checkpoint(
        labelled.groupBy(F.col("area").alias("home_area")).agg(
            F.count("*").alias("area_size")
        )
    )
    phrase_counts = materialize(
        labelled.select("area", F.explode("phrases").alias("phrase"))
        .groupBy("phrase", "area")
        .count()
        .groupBy("phrase")
        .agg(
            F.sum("count").alias("uses"), F.max(F.struct("count", "area")).alias("home")
        )
        .where(F.col("uses") >= min_tickets)
        .selectExpr(
            "phrase", "uses", "home.area AS home_area", "home.count AS home_tickets"
        )
    )
    is_bigram = F.col("phrase").contains(" ")
    exploded_word = F.explode(F.split("phrase", " "))
    unigrams = phrase_counts.where(~is_bigram)

    bigram_words = _filter_distinctive_phrases(
        phrase_counts.where(is_bigram), area_sizes, min_tickets
    ).withColumn("word", exploded_word)
    bigrams = materialize(
        join_lookup(
            bigram_words,
            unigrams.selectExpr("phrase AS word", "uses AS word_uses"),
            ["word"],
        )
        .where(F.col("uses") >= F.col("word_uses") * _MIN_COHESION)
        .select(*phrase_counts.columns)
        .distinct()
    )

    # Subtract each word's most frequent bigram from its counts, so "account mapping" does not make "account" a topic.
    top_bigram_per_word = (
        bigrams.select(
            exploded_word.alias("phrase"),
            F.struct("uses", "home_area", "home_tickets").alias("pair"),
        )
        .groupBy("phrase")
        .agg(F.max("pair").alias("pair"))
    )
    same_area_bigram_count = F.when(
        F.col("pair.home_area") == F.col("home_area"), F.col("pair.home_tickets")
    )
    adjusted_unigrams = unigrams.join(
        top_bigram_per_word, "phrase", "left"
    ).withColumns(
        {
            "uses": F.col("uses") - F.zeroifnull("pair.uses"),
            "home_tickets": F.col("home_tickets")
            - F.zeroifnull(same_area_bigram_count),
        }
    )
    return union_all(
        [
            bigrams,
            _filter_distinctive_phrases(adjusted_unigrams, area_sizes, min_tickets),
        ]
    ).select("phrase", "home_area", "home_tickets")


def assign_topics(tickets: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each ticket its best topic, preferring its own area, then bigrams, then the most frequent phrase."""
    mentions = tickets.select("ticket_id", "area", F.explode("phrases").alias("phrase"))
    ranking_key = F.struct(
        F.col("home_area").eqNullSafe(F.col("area")).alias("is_own_area"),
        F.col("phrase").contains(" ").alias("is_pair"),
        "home_tickets",
        "phrase",
        "home_area",
    )
    candidates = join_lookup_salted(mentions, topics, ["phrase"], ["ticket_id"])
    best_topics = candidates.groupBy("ticket_id").agg(F.max(ranking_key).alias("best"))
    return tickets.join(best_topics, "ticket_id", "left").withColumns(
        {
            "feature_area": F.coalesce("best.home_area", "area"),
            "topic": F.col("best.phrase"),
        }
    )


def _filter_distinctive_phrases(
    phrase_counts: DataFrame, area_sizes: DataFrame, min_tickets: int
) -> DataFrame:
    """Keep the phrases that meet the minimum ticket count and lift in their primary area."""
    other_areas_size = area_sizes.select(F.sum("area_size")).scalar() - F.col(
        "area_size"
    )
    # Smooth the other areas' count by 0.5, so a rare phrase does not reach the lift threshold by chance.
    other_areas_rate = F.zeroifnull(
        F.try_divide(F.col("uses") - F.col("home_tickets") + 0.5, other_areas_size)
    )
    return (
        phrase_counts.where(F.col("home_tickets") >= min_tickets)
        .join(area_sizes, "home_area")
        .where(
            F.col("home_tickets") / F.col("area_size") >= other_areas_rate * _MIN_LIFT
        )
    )


def _with_trend(weekly: DataFrame, min_tickets: int) -> DataFrame:
    topic_keys = ["feature_area", "topic"]
    baseline_window = trailing_days_window(
        topic_keys, "ticket_week", 7 * BASELINE_WEEKS, lag=1
    )
    count = F.col("ticket_count")
    baseline = F.col("baseline")
    is_surge = (count >= min_tickets) & (F.col("surge_score") >= _SURGE_THRESHOLD)
    is_new_topic = F.datediff("ticket_week", "first_week") < 7 * BASELINE_WEEKS
    trend = (
        F.when(is_surge & is_new_topic, "emerging")
        .when(is_surge, "surging")
        .when(F.col("weeks_seen") * 2 >= BASELINE_WEEKS, "recurring")
        .otherwise("occasional")
    )
    return (
        weekly.withColumns(
            {
                "first_week": F.min("ticket_week").over(
                    Window.partitionBy(*topic_keys)
                ),
                "weeks_seen": F.count("*").over(baseline_window),
                "baseline": F.zeroifnull(F.sum(count).over(baseline_window))
                / BASELINE_WEEKS,
            }
        )
        .withColumn("surge_score", (count - baseline) / F.sqrt(baseline + 1))
        .withColumn("trend", trend)
    )
