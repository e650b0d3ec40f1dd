"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One bucket per bit of a long, so a single bitmask records which salts a group uses.
_NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffles.
    A plain join shares them with any adjacent aggregation on the same key, which leaves the hot key
    in one task. A null-safe join is partitioned differently, so its shuffles are not shared.
    Consecutive null-safe joins on the same keys would still share them; materialize in between.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    having: str = "true",
    **agg_exprs: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window would send each group to a single task. This uses partial aggregation instead, and salts
    the join back by the `spread_by` columns. A group's aggregates are replicated only to the salts
    its rows use, so small groups incur no overhead. `df` is read twice.
    """
    groups = _aggregate_with_salt_mask(
        df, keys, spread_by, *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return _join_on_salts(df, groups.where(having), keys, spread_by, "inner")


def join_lookup_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    among: DataFrame | None = None,
) -> DataFrame:
    """Run `join_lookup` with the salting of `with_group_aggregates`, for keys known to be skewed.

    `df` is read a second time to find its salts, unless `among` provides a superset that is cheaper to read.
    """
    salt_masks = _aggregate_with_salt_mask(
        df if among is None else among, keys, spread_by
    )
    return _join_on_salts(
        df, join_lookup(salt_masks, lookup, keys), keys, spread_by, how
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(_NUM_SALT_BUCKETS)))


def _aggregate_with_salt_mask(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    return (
        _with_salt(df, spread_by)
        .groupBy(*keys)
        .agg(F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *agg_exprs)
    )


def _join_on_salts(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salts = F.expr(
        f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated = groups.withColumn("_salt", F.explode(salts)).drop("_salts")
    return join_lookup(
        _with_salt(df, spread_by), replicated, [*keys, "_salt"], how
    ).drop("_salt")
