"""Null-safe predicates that always evaluate to true or false."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_in_null_safe(column_name: str, values: Collection) -> Column:
    """Check whether a column's value is in `values`, where None matches null."""
    column = F.col(column_name)
    is_match = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )
