"""Deduplicated fact tables.

Staging and the marts keep every delivered row, so reports read from these functions instead. Callers
pass the columns they need, and the rest are pruned before the deduplication shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.catalog import MODELS
from tillmark.functions.amounts import difference
from tillmark.operators.picks import deduplicate, latest_per_key, latest_version
from tillmark.warehouse import Warehouse

ColumnOrName = Column | str


def card_transactions(
    warehouse: Warehouse, *columns: ColumnOrName, where: ColumnOrName = "true"
) -> DataFrame:
    """Return card transactions, deduplicated by `card_transaction_id`."""
    return _read_deduplicated(
        warehouse, "stg_card_transactions", "card_transaction_id", columns, where
    )


def approved_sales(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return approved card sales, deduplicated by `card_transaction_id`."""
    return card_transactions(warehouse, *columns, where="is_sale AND is_approved")


def with_dispute_flag(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Add a `disputed` column that is true for card transactions with a matching chargeback."""
    dispute_flags = (
        warehouse["stg_chargebacks"]
        .selectExpr("card_transaction_id", "true AS disputed")
        .distinct()
    )
    return transactions.join(dispute_flags, "card_transaction_id", "left").fillna(
        False, ["disputed"]
    )


def chargebacks(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return chargebacks, deduplicated by `chargeback_id`."""
    return _read_deduplicated(warehouse, "stg_chargebacks", "chargeback_id", columns)


def get_screenings(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return sanctions screenings, deduplicated by `screening_id`."""
    return _read_deduplicated(
        warehouse, "stg_sanctions_screenings", "screening_id", columns
    )


def get_kyc_steps(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return KYC step attempts, deduplicated by `step_id`."""
    return _read_deduplicated(warehouse, "stg_kyc_check_steps", "step_id", columns)


def get_kyc_checks(warehouse: Warehouse) -> DataFrame:
    """Return one row per `check_id`, with its `org_id`."""
    return deduplicate(
        warehouse["kyc_kyb_checks"].toDF("check_id", "org_id"), "check_id"
    )


def current_payments(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return the most recently loaded version of each `payment_id`."""
    versions = warehouse["stg_payments"].select("payment_id", "loaded_at", *columns)
    if "payments" not in warehouse.sources.deduplicated:
        versions = latest_version(versions, "payment_id", "loaded_at")
    return versions.drop("loaded_at")


def gross_profit() -> Column:
    """Compute a payment's `gross_profit_usd` without floating-point subtraction error, so it is safe to sum."""
    return difference("platform_fee_amount", F.zeroifnull("third_party_fee_amount"))


def health_snapshots(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return one snapshot per `org_id` and valid `score_date`, keeping the latest rescoring (highest id)."""
    scores = warehouse["stg_customer_health_scores"].dropna(
        subset=["org_id", "score_date"]
    )
    projected = scores.select("org_id", "score_date", "health_score_id", *columns)
    return latest_per_key(projected, ["org_id", "score_date"], ["health_score_id"])


def get_customers(warehouse: Warehouse, *columns: ColumnOrName) -> DataFrame:
    """Return `org_id` and the requested columns for customer orgs, excluding internal accounts."""
    return (
        warehouse["stg_organizations"]
        .where("is_customer_org")
        .select("org_id", *columns)
    )


def _read_deduplicated(
    warehouse: Warehouse,
    model: str,
    key: str,
    columns: tuple[ColumnOrName, ...],
    where: ColumnOrName = "true",
) -> DataFrame:
    df = warehouse[model].where(where).select(key, *columns)
    return (
        df
        if warehouse.sources.deduplicated.issuperset(MODELS[model].inputs)
        else deduplicate(df, key)
    )
