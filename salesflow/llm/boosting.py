"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Trees are grown level-wise. At each level, a single aggregation sums the logistic loss gradients by
node, feature and bin. The best splits are chosen from these histograms, whose size is independent of
the data size. The fitted model is a single SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    percentile,
    posexplode,
)

from salesflow.sources.parquet import materialize

# L2 regularization term, added to each leaf's Hessian to shrink leaf values towards zero.
_L2_PENALTY = 1.0
# Minimum loss reduction required for a split, in nats summed over all examples.
_MIN_GAIN = 2.0


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n routes values <= its threshold to node 2n and the rest to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass
class BoostedTrees:
    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        log_odds = " + ".join(
            [f"{self.base!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = 8,
    max_depth: int = 3,
    learning_rate: float = 0.6,
    n_bins: int = 32,
) -> BoostedTrees:
    """Fit boosted trees to predict the boolean ``label`` from numeric ``features``. Rows with nulls are dropped.

    With no training examples, the model always predicts 0.5. Boosting stops early if no split has enough gain.
    """
    train_df = examples.select(*features, label).dropna()
    quantile_levels = [i / n_bins for i in range(1, n_bins + 1)]
    quantiles = (percentile(feature, quantile_levels) for feature in features)
    n_rows, n_positive, *bin_edges = train_df.agg(
        count("*"), count_if(label), *quantiles
    ).first()
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    if not n_rows:
        return model

    # Rounding values up to a bin edge preserves every threshold comparison and lets many rows be grouped together.
    binned = (
        _bin_feature(feature, sorted(set(edges)))
        for feature, edges in zip(features, bin_edges, strict=True)
    )
    counts = materialize(
        train_df.groupBy(*binned).agg(
            count("*").alias("_rows"), count_if(label).alias("_positive")
        )
    )
    for _ in range(n_trees):
        tree = _grow_tree(
            counts.withColumn("_p", model.probability()),
            features,
            max_depth,
            learning_rate,
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _bin_feature(feature: str, edges: list[float]) -> Column:
    cases = " ".join(f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in edges)
    return expr(f"CASE {cases} END").alias(feature)


def _grow_tree(
    counts: DataFrame, features: Sequence[str], max_depth: int, learning_rate: float
) -> Tree:
    tree, leaves = Tree(), [1]
    for _ in range(max_depth):
        leaf_rows = counts.withColumn("_node", expr(tree.sql(str))).where(
            col("_node").isin(leaves)
        )
        by_feature = leaf_rows.select(
            "_node", "_rows", "_positive", "_p", posexplode(array(*features))
        )
        # Round so that floating-point summation order does not break ties between splits.
        sums = by_feature.groupBy("_node", "pos", "col").agg(
            expr("round(sum(_positive - _rows * _p), 6)"),
            expr("round(sum(_rows * _p * (1 - _p)), 6)"),
        )
        histograms = defaultdict(list)
        for node, feature, *bin_sums in sorted(sums.collect()):
            histograms[node, feature].append(bin_sums)

        parents, leaves = leaves, []
        for node in parents:
            candidates = (
                (*_find_best_split(histograms[node, index]), name)
                for index, name in enumerate(features)
            )
            gain, threshold, left, right, feature = max(
                candidates, key=lambda candidate: round(candidate[0], 3)
            )
            if gain >= _MIN_GAIN:
                tree.splits[node] = feature, threshold
                tree.values |= {
                    2 * node: learning_rate * left,
                    2 * node + 1: learning_rate * right,
                }
                leaves += [2 * node, 2 * node + 1]
        if not leaves:
            break
    return tree


def _find_best_split(histogram: list[list[float]]) -> tuple[float, float, float, float]:
    """Return the best gain, threshold and left/right Newton steps from ascending (edge, residual, Hessian) bins."""
    residual = sum(row[1] for row in histogram)
    hessian = sum(row[2] for row in histogram)
    best = (0.0, 0.0, 0.0, 0.0)
    left_residual = 0.0
    left_hessian = 0.0
    for edge, bin_residual, bin_hessian in histogram[:-1]:
        left_residual += bin_residual
        left_hessian += bin_hessian
        left = left_residual / (left_hessian + _L2_PENALTY)
        right = (residual - left_residual) / (hessian - left_hessian + _L2_PENALTY)
        gain = (
            left * left_residual
            + right * (residual - left_residual)
            - residual**2 / (hessian + _L2_PENALTY)
        ) / 2
        if gain > best[0]:
            best = gain, edge, left, right
    return best
