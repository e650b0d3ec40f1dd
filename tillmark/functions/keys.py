"""Surrogate keys for the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changing the separator or the null placeholder would invalidate keys already stored downstream.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 hash of the columns, cast to strings and concatenated."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
