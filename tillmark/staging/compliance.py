"""Staging models for KYC/KYB checks and sanctions screenings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.dates import period_start
from tillmark.staging.base import ORG_ID_RENAME, stage

# KYC check steps, in the order a customer completes them.
KYC_STEPS = ("personal_details", "company_details", "legal_details", "industry")


def stage_kyc_steps(raw: DataFrame) -> DataFrame:
    """Add pass/fail flags and the step order, which is null for an unknown step."""
    position = F.array_position(F.lit(list(KYC_STEPS)), F.col("step_name"))
    return stage(
        raw, "kyc_kyb_check_steps", {"id": "step_id", "kyc_kyb_check_id": "check_id"}
    ).withColumns(
        {
            "passed": F.col("status") == "passed",
            "failed": F.col("status") == "failed",
            "is_legal_details_step": F.col("step_name") == "legal_details",
            "step_order": F.nullifzero(position),
        }
    )


def stage_screenings(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag outcomes, delays and the problematic list version. A later review does not change the flags."""
    outcome = F.col("outcome")
    return stage(
        raw, "sanctions_screenings", {"id": "screening_id", **ORG_ID_RENAME}
    ).withColumns(
        {
            "is_clear": outcome == "clear",
            "is_false_positive": outcome == "potential_match",
            "is_true_positive": outcome == "confirmed_match",
            "caused_delay": F.col("caused_payment_delay"),
            "is_problematic_list_version": F.col("screening_list_version")
            == settings.flagged_list_version,
            "screened_month": period_start("screened_at", "month"),
        }
    )
