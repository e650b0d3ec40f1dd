"""Predict which approved card sales will be disputed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.dates import timestamp_literal
from tillmark.functions.scales import log_odds, clamped_log1p
from tillmark.learning import binary
from tillmark.learning.store import ModelStore
from tillmark.marts.dimensions import org_dimension_keys
from tillmark.operators.joins import join_lookup_salted
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize, resolve_target
from tillmark.warehouse import Warehouse

_CARD_FEATURES = (
    "three_ds_status",
    "avs_result",
    "cvv_result",
    "card_funding_type",
    "card_country",
)
_FEATURES = (*_CARD_FEATURES, "industry", "risk", "is_unscored", "size", "is_tiny")

# Amounts below this threshold (USD) are typical of card testing fraud.
_SMALL_SALE_THRESHOLD = 3


def chargeback_prediction(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_before: date = date(2025, 7, 1),
    mature_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Train and save a dispute model on sales before `train_before`, then score all later sales.

    Disputes take months to arrive, so the report in the model directory compares the model with the
    upstream risk score only on sales before `mature_before`, which are flagged `is_mature`.
    """
    store = ModelStore(spark, resolve_target(spark, target), "dispute_model")
    sales = materialize(build_dispute_examples(Warehouse(spark, source)))
    is_training = F.col("created_at") < timestamp_literal(train_before)
    store.save(
        binary.train(sales.where(is_training), _FEATURES, "disputed", prior_strength=5)
    )

    is_mature = (F.col("created_at") < timestamp_literal(mature_before)).alias(
        "is_mature"
    )
    scored = binary.score(
        store.load(), sales.where(~is_training), "dispute_probability"
    )
    scored = materialize(
        scored.select(
            "card_transaction_id",
            "dispute_probability",
            "disputed",
            is_mature,
            "risk_score",
        )
    )
    score_cols = {"model": "dispute_probability", "supplied": "risk_score"}
    store.save_report(
        binary.backtest(scored.where("is_mature"), "disputed", score_cols)
    )
    return scored.drop("risk_score")


def build_dispute_examples(warehouse: Warehouse) -> DataFrame:
    """Build one labelled row per approved sale with a timestamp, using features of the sale and its industry.

    Risk and size are binned, so the number of distinct examples is bounded regardless of the number of sales.
    """
    sales = facts.approved_sales(
        warehouse, "org_id", "created_at", "amount_usd", "risk_score", *_CARD_FEATURES
    )
    labelled = facts.with_dispute_flag(warehouse, sales.where("created_at IS NOT NULL"))
    orgs = org_dimension_keys(warehouse["organizations"])
    transactions = warehouse["stg_card_transactions"]
    return join_lookup_salted(
        labelled, orgs, ["org_id"], ["card_transaction_id"], "left", among=transactions
    ).select(
        "card_transaction_id",
        "created_at",
        "risk_score",
        "disputed",
        *_CARD_FEATURES,
        F.col("industry_id").cast("string").alias("industry"),
        F.round(log_odds("risk_score"), 1).alias("risk"),
        F.col("risk_score").isNull().cast("double").alias("is_unscored"),
        F.rint(clamped_log1p("amount_usd")).alias("size"),
        (F.col("amount_usd") < _SMALL_SALE_THRESHOLD).cast("double").alias("is_tiny"),
    )
