"""Campaign payback period and return on spend."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import exact_sum, exact_sum_over, safe_divide
from tillmark.functions.dates import timestamp_literal, month_number, period_start
from tillmark.marts.campaign_churn import last_touch_campaigns
from tillmark.operators.series import min_subquery, fill_gaps
from tillmark.reports.revenue.recurring import org_mrr_changes
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse


def campaign_payback(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each campaign's cumulative subscription revenue and the first month in which it covered spend.

    Acquisition cost alone is misleading if orgs churn early. Revenue is attributed to an org's last-touch
    campaign, as in the campaign mart. `payback_month` is null until the spend is covered.
    """
    warehouse = Warehouse(spark, source)
    mrr_changes = checkpoint(
        org_mrr_changes(warehouse["stg_subscriptions"])
        .join(last_touch_campaigns(warehouse["campaign_attributions"]), "org_id")
        .groupBy("campaign_id", "mrr_month")
        .agg(exact_sum("change").alias("change"))
    )
    first_month = min_subquery(mrr_changes, "mrr_month")
    last_month = period_start(timestamp_literal(as_of), "month")
    cumulative_window = Window.partitionBy("campaign_id").orderBy("mrr_month")
    monthly_revenue = (
        fill_gaps(
            mrr_changes,
            ["campaign_id"],
            "mrr_month",
            first_month,
            last_month,
            "1 month",
        )
        .withColumn("mrr", exact_sum_over("change", cumulative_window))
        .withColumn("earned", exact_sum_over("mrr", cumulative_window))
    )
    is_paid_back = (F.col("earned") > 0) & (F.col("earned") >= F.col("spend_usd"))
    return (
        warehouse["stg_marketing_campaigns"]
        .join(monthly_revenue, "campaign_id", "left")
        .groupBy(
            "campaign_id",
            "campaign_name",
            F.col("started_at").alias("campaign_start_date"),
            "spend_usd",
        )
        .agg(
            F.zeroifnull(F.max_by("mrr", "mrr_month")).alias("current_mrr_usd"),
            F.zeroifnull(F.max("earned")).alias("revenue_usd"),
            F.min(F.when(is_paid_back, F.col("mrr_month"))).alias("payback_month"),
        )
        .select(
            "*",
            (month_number("payback_month") - month_number("campaign_start_date")).alias(
                "months_to_payback"
            ),
            safe_divide("revenue_usd", "spend_usd").alias("return_on_spend"),
        )
    )
