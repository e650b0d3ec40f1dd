"""Unicode-aware tokenization and bigram extraction for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null input gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def phrases(tokens: str) -> Column:
    """Return the distinct unigrams of a token array, followed by its distinct space-joined bigrams."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    return F.array_union(tokens, F.array_compact(bigrams))
