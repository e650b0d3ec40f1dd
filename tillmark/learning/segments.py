"""Cluster orgs into usage segments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.concurrency import run_concurrently
from tillmark.functions.scales import clamped_log1p
from tillmark.operators.picks import latest_per_key
from tillmark.sources.reader import Source
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import materialize, resolve_target
from tillmark.warehouse import Warehouse

USAGE_FEATURES = (
    "login_count_30d",
    "payments_count_30d",
    "payment_volume_30d_usd",
    "support_ticket_count_30d",
    "days_since_last_login",
)


def org_usage_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Return each org's k-means segment and distance to its centroid, based on its latest health snapshot.

    Features are log-transformed and standardised, so no single feature or very large org dominates. The
    tables `usage_segments/scaling` and `usage_segments/means` are enough to assign a new org to a segment.
    """
    output_dir = f"{resolve_target(spark, target)}/usage_segments"
    snapshots = (
        Warehouse(spark, source)["stg_customer_health_scores"]
        .dropna(subset=["org_id", "score_date"])
        .select(
            "org_id",
            "score_date",
            "health_score_id",
            *[clamped_log1p(name).alias(name) for name in USAGE_FEATURES],
        )
    )
    usage = materialize(
        latest_per_key(snapshots, ["org_id"], ["score_date", "health_score_id"])
    )
    points = _standardise(usage, StoredTable(spark, f"{output_dir}/scaling"))
    clustered = _cluster(points, segments, restarts)

    centroids = StoredTable(spark, f"{output_dir}/means")
    centroids.replace(
        clustered.groupBy("segment").agg(
            F.count("*").alias("org_count"),
            *[F.avg(name).alias(f"mean_{name}") for name in USAGE_FEATURES],
        )
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in USAGE_FEATURES)
    )
    return clustered.join(centroids.read(), "segment").select(
        "org_id",
        "health_score_id",
        F.col("segment").cast("bigint"),
        distance.alias("distance"),
    )


def _standardise(usage: DataFrame, scaling_table: StoredTable) -> DataFrame:
    """Save each feature's mean and standard deviation and return z-scores. A constant feature becomes 0."""
    scaling_table.replace(
        usage.agg(
            *[F.avg(name).alias(f"mean_{name}") for name in USAGE_FEATURES],
            *[F.stddev_pop(name).alias(f"spread_{name}") for name in USAGE_FEATURES],
        )
    )
    stats = scaling_table.read().first()
    return usage.withColumns(
        {
            name: F.zeroifnull(
                F.try_divide(
                    F.col(name) - stats[f"mean_{name}"], F.lit(stats[f"spread_{name}"])
                )
            )
            for name in USAGE_FEATURES
        }
    )


def _cluster(points: DataFrame, segments: int, restarts: int) -> DataFrame:
    """Add `segment` from the lowest-cost k-means run, since a single run can converge to a poor local optimum."""
    if points.isEmpty():
        return points.withColumn("segment", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.array(*USAGE_FEATURES)))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=segments,
            seed=seed,
            maxIter=100,
            tol=2e-3,
            solver="row",
            predictionCol="segment",
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
