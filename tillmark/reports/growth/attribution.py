"""Multi-touch attribution of signups to marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.conditions import is_true
from tillmark.functions.dates import elapsed
from tillmark.marts.campaign_churn import ACTIVATED_STATUSES
from tillmark.operators.joins import join_lookup
from tillmark.operators.markov import compute_expected_visits
from tillmark.operators.ordered import max_aggregate, with_running_aggregates
from tillmark.operators.picks import deduplicate
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint, materialize
from tillmark.warehouse import Warehouse

_TOUCH_ORDER = ("touchpoint_at", "campaign_id", "touch_id")


def get_signup_touches(warehouse: Warehouse) -> DataFrame:
    """Return each customer's deduplicated marketing touches up to signup, with the org's `activated` flag."""
    touches = warehouse["campaign_attributions"].selectExpr(
        "id AS touch_id",
        "organization_id AS org_id",
        "marketing_campaign_id AS campaign_id",
        "touchpoint_at",
    )
    activated = is_true(F.col("account_status").isin(*ACTIVATED_STATUSES))
    orgs = facts.get_customers(
        warehouse, "org_created_at", activated.alias("activated")
    )
    return (
        join_lookup(deduplicate(touches.dropna(), "touch_id"), orgs, ["org_id"])
        .where("touchpoint_at <= org_created_at")
        .drop("org_created_at")
    )


def multi_touch_attribution(
    spark: SparkSession, source: Source, half_life_days: float = 7
) -> DataFrame:
    """Attribute signups to campaigns using first-touch, last-touch, linear and time-decay models.

    Each org contributes one credit per model, so each credit column sums to the number of orgs.
    """
    touches = materialize(
        get_signup_touches(Warehouse(spark, source)).drop("activated")
    )
    touch = F.struct(*_TOUCH_ORDER)
    journeys = touches.groupBy("org_id").agg(
        F.min(touch).alias("first"), F.max(touch).alias("last")
    )
    decay = F.pow(
        0.5, elapsed("touchpoint_at", "last.touchpoint_at", "day") / half_life_days
    )
    org_campaigns = materialize(
        join_lookup(touches, journeys, ["org_id"])
        .groupBy("org_id", "campaign_id")
        .agg(
            F.count("*").alias("touches"),
            F.count_if(touch == F.col("first")).alias("is_first"),
            F.count_if(touch == F.col("last")).alias("is_last"),
            F.sum(decay).alias("weight"),
        )
    )
    org_totals = org_campaigns.groupBy("org_id").agg(
        F.sum("touches").alias("all_touches"), F.sum("weight").alias("all_weight")
    )
    return (
        join_lookup(org_campaigns, org_totals, ["org_id"])
        .groupBy("campaign_id")
        .agg(
            F.sum("touches").alias("touch_count"),
            F.count("*").alias("touched_orgs"),
            F.sum("is_first").alias("first_touch_credit"),
            F.sum("is_last").alias("last_touch_credit"),
            F.sum(F.col("touches") / F.col("all_touches")).alias("linear_credit"),
            F.sum(F.col("weight") / F.col("all_weight")).alias("time_decay_credit"),
        )
    )


def attribution_removal_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Credit each campaign by its removal effect: the drop in activation if no journey through it converted.

    Journeys are modeled as a first-order Markov chain over campaigns. All removal effects are derived
    from one expected-visits matrix, which avoids solving the chain again for each campaign.
    """
    transitions = checkpoint(
        _count_journey_transitions(get_signup_touches(Warehouse(spark, source)))
    )
    campaigns = transitions.groupBy("target").agg(
        F.sum("moves").alias("touches"),
        F.sum(F.when(F.col("source").isNull(), F.col("moves")).otherwise(0)).alias(
            "starts"
        ),
        F.sum("wins").alias("wins"),
    )
    source_totals = campaigns.withColumnRenamed("target", "source")
    transition_probs = (
        transitions.drop("wins")
        .join(source_totals, "source")
        .selectExpr("source", "target", "moves / touches AS weight")
    )
    expected_visits = compute_expected_visits(
        campaigns.select("target"), transition_probs
    )

    # Starting from each campaign, compute the conversion probability and expected visits to that same campaign.
    conversion_stats = (
        expected_visits.join(campaigns, "target")
        .groupBy("source")
        .agg(
            F.sum(F.col("weight") * F.col("wins") / F.col("touches")).alias(
                "win_chance"
            ),
            F.sum(F.when(F.col("source") == F.col("target"), F.col("weight"))).alias(
                "returns"
            ),
        )
    )
    # The chain is fitted from transition counts, so its expected conversions and visits equal the
    # observed conversions and touches. Dividing by `returns` gives the number of first visits.
    campaign_conversions = checkpoint(
        conversion_stats.join(source_totals, "source").selectExpr(
            "source AS campaign_id",
            "starts",
            "wins",
            "touches / returns * win_chance AS through",
        )
    )
    totals = campaign_conversions.selectExpr(
        "sum(starts)", "sum(wins)", "sum(through)"
    ).first()
    journey_count, conversion_count, total_lost_conversions = (
        F.lit(total).cast("double") for total in totals
    )
    lost_conversions = F.least("through", conversion_count)
    return campaign_conversions.select(
        "campaign_id",
        (conversion_count / journey_count).alias("base_probability"),
        ((conversion_count - lost_conversions) / journey_count).alias(
            "probability_without"
        ),
        F.try_divide(lost_conversions, conversion_count).alias("removal_effect"),
        F.try_divide(conversion_count * lost_conversions, total_lost_conversions).alias(
            "credited_orgs"
        ),
    )


def _count_journey_transitions(touches: DataFrame) -> DataFrame:
    """Count transitions and conversions per `source` and `target` campaign. A null `source` marks a journey start."""
    touch = F.struct(*_TOUCH_ORDER)
    journeys = with_running_aggregates(
        touches,
        ["org_id"],
        _TOUCH_ORDER,
        before={"previous": max_aggregate(touch)},
        overall={"last": max_aggregate(touch)},
    )
    return journeys.groupBy(
        F.col("previous.campaign_id").alias("source"),
        F.col("campaign_id").alias("target"),
    ).agg(
        F.count("*").alias("moves"),
        F.count_if((touch == F.col("last")) & F.col("activated")).alias("wins"),
    )
