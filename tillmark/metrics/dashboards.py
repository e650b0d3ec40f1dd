"""Predefined metric queries, one per business area.

The mart is read from `target` if one is given, and otherwise computed from the sources.
Any field of `MetricQuery` can be overridden by keyword, as in `metrics_org(spark, source, grain="year")`.
"""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.metrics.definitions import CAMPAIGN, CHARGEBACK, INTERCHANGE, ORG, SUPPORT
from tillmark.metrics.query import MetricQuery
from tillmark.sources.reader import Source


def metrics_org(
    spark: SparkSession, source: Source, target: str | None = None, **choices: Any
) -> DataFrame:
    """Return the count, current recurring revenue and health of retained orgs by signup month, plan and health band."""
    query = MetricQuery(
        list(ORG.metrics), ["plan_tier", "health_band"], "month", {"is_churned": False}
    )
    return replace(query, **choices).answer(spark, source, target)


def metrics_campaign(
    spark: SparkSession, source: Source, target: str | None = None, **choices: Any
) -> DataFrame:
    """Return spend, attributed orgs, early churn and acquisition cost by start year and channel, with a total."""
    query = MetricQuery(list(CAMPAIGN.metrics), ["channel"], "year", with_total=True)
    return replace(query, **choices).answer(spark, source, target)


def metrics_chargeback(
    spark: SparkSession, source: Source, target: str | None = None, **choices: Any
) -> DataFrame:
    """Return sales, chargebacks, losses and the mean monthly chargeback rate by quarter and sector."""
    query = MetricQuery(
        list(CHARGEBACK.metrics), ["sector", "is_subscription_box"], "quarter"
    )
    return replace(query, **choices).answer(spark, source, target)


def metrics_interchange(
    spark: SparkSession, source: Source, target: str | None = None, **choices: Any
) -> DataFrame:
    """Return card transaction count, volume and interchange cost by month and merchant category."""
    query = MetricQuery(list(INTERCHANGE.metrics), ["mcc_category"], "month")
    return replace(query, **choices).answer(spark, source, target)


def metrics_support(
    spark: SparkSession, source: Source, target: str | None = None, **choices: Any
) -> DataFrame:
    """Return volume, SLA performance and CSAT for high and urgent priority tickets by week and feature area."""
    query = MetricQuery(
        list(SUPPORT.metrics),
        ["feature_area"],
        "week",
        {"priority": ["high", "urgent"]},
    )
    return replace(query, **choices).answer(spark, source, target)
