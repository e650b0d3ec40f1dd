"""Gradient-boosted trees, trained with DataFrame aggregations and evaluated as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmark.storage.workspace import ScratchSpace


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `l2` shrinks leaves with little data; `min_gain` is the loss reduction required to split."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Rows at or below node n's threshold go to 2n, and the rest to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, numbers: bool = False, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf index if `numbers` is true."""
        if node not in self.splits:
            return str(node) if numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold!r}D, {self.sql(numbers, 2 * node)}, {self.sql(numbers, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A tree ensemble. The log-odds of label 1 are `base` plus the sum of a row's leaf values."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def chance(self) -> Column:
        """Return the probability of label 1 as an expression that references the feature columns by name."""
        log_odds = " + ".join([f"{self.base!r}D", *(tree.sql() for tree in self.trees)])
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    examples: DataFrame,
    feature_cols: Sequence[str],
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Minimise logistic loss on a bounded sample with a 0/1 `label` and non-null double features.

    Features are binned by quantile and duplicate rows are aggregated. Each tree level then takes one
    aggregation, whose output size depends only on the number of nodes, features and bins. Ties between splits
    are broken by feature name, then by lowest threshold. With no examples, the model predicts 0.5.
    """
    quantile_levels = F.lit([step / config.bins for step in range(1, config.bins + 1)])
    quantiles = [
        F.array_distinct(F.percentile(name, quantile_levels)) for name in feature_cols
    ]
    count, positives, *bin_edges = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1), *quantiles
    ).first()
    model = BoostedTrees(log((positives + 0.5) / (count - positives + 0.5)))
    if positives in (0, count):
        return model

    binned_cols = [
        _bin_upper_edge(F.col(name), edges).alias(name)
        for name, edges in zip(feature_cols, bin_edges)
    ]
    derivatives = {
        "gradient": F.expr("count * (chance - label)"),
        "hessian": F.expr("count * chance * (1 - chance)"),
    }
    with ScratchSpace() as scratch:
        # The aggregated sample is small, so coalesce it to one partition to avoid a shuffle in every aggregation.
        bin_counts = scratch.store(
            examples.groupBy("label", *binned_cols).count().coalesce(1)
        ).coalesce(1)
        for _ in range(config.trees):
            gradients = bin_counts.withColumn("chance", model.chance()).withColumns(
                derivatives
            )
            model.trees.append(_grow_tree(gradients, feature_cols, config))
    return model


def _bin_upper_edge(value: Column, edges: list[float]) -> Column:
    return F.coalesce(
        F.get(F.filter(F.lit(edges), lambda edge: edge >= value), 0), F.lit(edges[-1])
    )


def _grow_tree(
    gradients: DataFrame, feature_cols: Sequence[str], config: BoostingConfig
) -> Tree:
    stack_args = ", ".join(f"'{name}', {name}" for name in feature_cols)
    stack_expr = f"stack({len(feature_cols)}, {stack_args}) AS (feature, edge)"
    sums = [F.sum(name).alias(name) for name in ("gradient", "hessian")]
    tree, frontier = Tree(), [1]
    for _ in range(config.depth):
        frontier_rows = gradients.withColumn(
            "node", F.expr(tree.sql(numbers=True))
        ).where(F.col("node").isin(frontier))
        stacked = frontier_rows.selectExpr("node", "gradient", "hessian", stack_expr)
        histogram = sorted(
            stacked.groupBy("node", "feature", "edge").agg(*sums).collect()
        )
        for node, bins in groupby(histogram, lambda row: row.node):
            _split_node(tree, node, list(bins), config)
        frontier = [
            2 * node + side
            for node in frontier
            if node in tree.splits
            for side in (0, 1)
        ]
        if not frontier:
            break
    return tree


def _split_node(
    tree: Tree, node: int, histogram: list[Row], config: BoostingConfig
) -> None:
    """Set the node's value to its Newton step, and apply the best split if its gain exceeds `min_gain`."""

    def newton_step(gradient: float, hessian: float) -> float:
        return -config.learning_rate * gradient / (hessian + config.l2)

    def gain(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + config.l2) / 2

    bins_by_feature = [
        list(bins) for _, bins in groupby(histogram, lambda row: row.feature)
    ]
    total = sum(row.gradient for row in bins_by_feature[0]), sum(
        row.hessian for row in bins_by_feature[0]
    )
    tree.values[node], best_gain = newton_step(*total), config.min_gain
    for bins in bins_by_feature:
        left = 0.0, 0.0
        for row in bins[:-1]:
            left = left[0] + row.gradient, left[1] + row.hessian
            right = total[0] - left[0], total[1] - left[1]
            # Round to six decimals so floating-point summation order does not affect tie-breaking.
            if (
                split_gain := round(gain(*left) + gain(*right) - gain(*total), 6)
            ) > best_gain:
                best_gain, tree.splits[node] = split_gain, (row.feature, row.edge)
                tree.values |= {
                    2 * node: newton_step(*left),
                    2 * node + 1: newton_step(*right),
                }
