"""Feature scaling transforms for the machine learning models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_odds(score: Column | str) -> Column:
    """Return the logit of a 0-1 score after clamping it to [0.005, 0.995]. Nulls are preserved."""
    score = F.col(score) if isinstance(score, str) else score
    clamped = F.least(F.greatest(score, F.lit(0.005)), F.lit(0.995))
    return F.when(score.isNotNull(), F.log(clamped / (1 - clamped)))


def clamped_log1p(value: Column | str) -> Column:
    """Return ln(1 + x) of a count or an amount, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
