"""Aggregate functions over pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the non-null value with the highest count, or null if there is none. Ties go to the smallest value."""
    return F.min_by(
        value_column,
        F.when(
            F.col(value_column).isNotNull(),
            F.struct(-F.col(count_column), value_column),
        ),
    )
