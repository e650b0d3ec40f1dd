"""Dimension lookups, with source columns aliased to the names used by marts and reports."""

from pyspark.sql import DataFrame


def plan_attributes(plans: DataFrame, join_key: str = "plan_id") -> DataFrame:
    return plans.selectExpr(
        f"id AS {join_key}",
        "tier AS plan_tier",
        "base_price_usd AS plan_base_price_usd",
        "included_payments_count",
    )


def partner_attributes(partnerships: DataFrame) -> DataFrame:
    return partnerships.selectExpr(
        "id AS partner_id",
        "name AS partner_name",
        "partner_short_code",
        "partnership_type",
    )


def industry_attributes(industries: DataFrame) -> DataFrame:
    return industries.selectExpr(
        "id AS industry_id",
        "name AS industry_name",
        "sector",
        "typical_chargeback_rate",
    )


def processor_attributes(processors: DataFrame) -> DataFrame:
    return processors.selectExpr(
        "id AS processor_id", "name AS processor_name", "processor_type"
    )


def merchant_category_attributes(mcc_codes: DataFrame) -> DataFrame:
    return mcc_codes.selectExpr(
        "id AS mcc_id", "category AS mcc_category", "risk_band AS mcc_risk_band"
    )


def org_dimension_keys(organizations: DataFrame) -> DataFrame:
    """Return the industry, current plan and partner foreign keys for every org, including internal orgs."""
    return organizations.selectExpr(
        "id AS org_id", "industry_id", "current_plan_id", "partner_id"
    )
