"""The staging model for support tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.dates import timestamp_literal, period_start
from tillmark.staging.base import ORG_ID_RENAME, stage


def stage_tickets(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add resolution, sentiment and incident flags and calendar periods.

    The CSAT score keeps its raw value; the support mart parses it.
    """
    tickets = stage(
        raw,
        "support_tickets",
        {"id": "ticket_id", **ORG_ID_RENAME},
        keep_raw={"csat_score": "raw_csat"},
    )
    start, end = settings.incident_window
    during_incident = F.col("created_at").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    return tickets.withColumns(
        {
            "csat_score": F.col("raw_csat"),
            "is_resolved": F.col("status").isin("resolved", "closed"),
            "is_negative": F.col("sentiment") == "negative",
            "is_v418_spike_ticket": (F.col("feature_area") == settings.incident_feature)
            & during_incident,
            "ticket_week": period_start("created_at", "week"),
            "ticket_month": period_start("created_at", "month"),
        }
    ).drop("raw_csat")
