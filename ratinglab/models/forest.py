"""Histogram-based random forest regression on numeric features.

The input is scanned twice: once to compute quantile bins for each feature, and once to sum the target per combination
of bins for all bootstrap samples. The trees are then grown together. A single aggregation over those sums produces the
histograms of all new nodes, whose size depends on the number of leaves, features and bins rather than the row count.

Unlike in MLlib, trees are grown best-first up to a maximum number of leaves, and bootstrap weights are derived from
each row's ID columns, so neither partitioning nor task retries change the forest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.hashing import bootstrap_count, uniform
from ratinglab.functions.numeric import is_finite
from ratinglab.models.trees import FOREST_LEAVES, FOREST_TREES
from ratinglab.operators.distributions import value_counts
from ratinglab.session import create_local_table
from ratinglab.sources.scratch import materialize_and_observe

_NODES = "tree int, path string, n bigint, value double, feature string, threshold double, gain double"
# Differences between means below this tolerance are treated as floating-point error.
_LEAST_CONTRAST = 1e-12


@dataclass(frozen=True)
class Node:
    """A tree node: its bootstrap row count ``n``, mean target, best split and that split's squared error reduction."""

    n: int
    value: float
    feature: str | None = None
    threshold: float | None = None
    gain: float = 0.0


# Nodes keyed by path from the root: 0 (left) if feature <= threshold, 1 (right) if it is greater or missing.
Tree = dict[str, Node]


@dataclass(frozen=True)
class Forest:
    """A fitted forest whose predictions compile to a plain SQL expression."""

    trees: Sequence[Tree]

    def tree_values(self) -> Column:
        """Return an array column of per-tree predictions, computed from the feature columns."""
        return F.array(
            *(
                F.expr(_tree_to_sql(tree, lambda path: f"{tree[path].value!r}D"))
                for tree in self.trees
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``tree_values`` and their mean, ``predicted``."""
        mean = sum(
            F.col("tree_values")[tree_id] for tree_id in range(len(self.trees))
        ) / len(self.trees)
        return rows.withColumn("tree_values", self.tree_values()).withColumn(
            "predicted", mean
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to one row per node, for saving or inspection."""
        nodes = (
            (tree_id, *item)
            for tree_id, tree in enumerate(self.trees)
            for item in tree.items()
        )
        return create_local_table(
            spark,
            ((tree_id, path, *vars(node).values()) for tree_id, path, node in nodes),
            _NODES,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Forest:
        """Deserialize a forest from the output of ``to_table``."""
        trees: dict[int, Tree] = {}
        for tree_id, path, *node_fields in sorted(table.collect()):
            trees.setdefault(tree_id, {})[path] = Node(*node_fields)
        return cls(list(trees.values()))


def fit_numeric_forest(
    rows: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    target_col: str = "residual",
    trees: int = FOREST_TREES,
    max_leaves: int = FOREST_LEAVES,
    min_leaf_rows: int = 5,
    bins: int = 128,
    seed: int = 1,
) -> Forest:
    """Fit each tree on a bootstrap sample of the rows with a finite target, considering all features at every split.

    Rows with equal values in ``id_cols`` get the same bootstrap weights. For empty input, every tree predicts 0.
    """
    rows = rows.where(is_finite(F.col(target_col)))
    edges = _bin_edges(rows, features, bins)
    draws = (
        uniform(*id_cols, F.lit(seed), F.lit(tree_id)).alias(f"_draw_{tree_id}")
        for tree_id in range(trees)
    )
    binned = rows.select(
        *(
            F.expr(_bin_upper_edge_sql(name, edges[name])).alias(name)
            for name in features
        ),
        target_col,
        *draws,
    )
    # The last sample gives every row weight 1. It is the fallback when a bootstrap sample of a tiny input is empty.
    weights = [
        *(bootstrap_count(f"_draw_{tree_id}") for tree_id in range(trees)),
        F.lit(1),
    ]
    sums = F.array(
        *(
            F.struct(
                F.sum(weight).alias("_n"),
                F.sum(weight * F.col(target_col)).alias("_total"),
            )
            for weight in weights
        )
    )
    totals = (
        F.sum(F.col("_sums")[sample_id][name])
        for sample_id in range(trees + 1)
        for name in ("_n", "_total")
    )
    cells, totals = materialize_and_observe(
        binned.groupBy(*features).agg(sums.alias("_sums")), *totals
    )
    sample_ids = [tree_id if totals[2 * tree_id] else trees for tree_id in range(trees)]
    root_stats = (
        (totals[2 * sample_id] or 0, totals[2 * sample_id + 1] or 0.0)
        for sample_id in sample_ids
    )
    builders = [
        _TreeBuilder(Node(n, total / max(n, 1)), max_leaves, min_leaf_rows)
        for n, total in root_stats
    ]
    while any(pending_leaves := [builder.unexamined() for builder in builders]):
        histograms = _compute_histograms(
            cells, features, [builder.tree() for builder in builders], sample_ids
        )
        for (tree_id, path), histogram in histograms.groupby(["_tree", "_path"]):
            if path in pending_leaves[tree_id]:
                builders[tree_id].examine(path, histogram)
    return Forest([builder.tree() for builder in builders])


class _TreeBuilder:
    """Training state for one tree. Whole levels are evaluated in advance to avoid a Spark query per split."""

    def __init__(self, root: Node, max_leaves: int, min_leaf_rows: int):
        self._nodes, self._examined = {"": root}, set()
        self._max_leaves = max_leaves
        self._min_leaf_rows = min_leaf_rows

    def tree(self) -> Tree:
        """Build the current tree by repeatedly splitting the leaf with the largest known gain."""
        tree, leaves = {}, [""]
        while len(leaves) < self._max_leaves:
            best_path = max(leaves, key=lambda path: self._nodes[path].gain)
            if self._nodes[best_path].feature is None:
                break
            tree[best_path] = self._nodes[best_path]
            leaves = [
                *(path for path in leaves if path != best_path),
                best_path + "0",
                best_path + "1",
            ]
        return tree | {
            path: Node(self._nodes[path].n, self._nodes[path].value) for path in leaves
        }

    def unexamined(self) -> set[str]:
        """Return the paths of current leaves that are large enough to split and have not been evaluated yet."""
        return {
            path
            for path, node in self.tree().items()
            if node.n >= 2 * self._min_leaf_rows
        } - self._examined

    def examine(self, path: str, histograms: pd.DataFrame) -> None:
        """Find and record the best split for the node at ``path``."""
        self._examined.add(path)
        for feature, histogram in histograms.sort_values("_edge").groupby("_feature"):
            node = self._nodes[path]
            n_left = histogram["_n"].cumsum()
            left_total = histogram["_total"].cumsum()
            is_valid_split = np.minimum(n_left, node.n - n_left) >= self._min_leaf_rows
            n_right = node.n - n_left
            right_total = left_total.iloc[-1] - left_total
            mean_diff = (left_total / n_left - right_total / n_right)[
                is_valid_split
            ].abs()
            gains = (
                n_left
                * (n_right / node.n)
                * mean_diff[mean_diff > _LEAST_CONTRAST] ** 2
            ).dropna()
            if gains.max() > node.gain:
                best_bin = gains.idxmax()
                split = (
                    feature,
                    float(histogram["_edge"][best_bin]),
                    float(gains[best_bin]),
                )
                self._nodes[path] = Node(node.n, node.value, *split)
                for side, n, total in (
                    ("0", n_left, left_total),
                    ("1", n_right, right_total),
                ):
                    self._nodes[path + side] = Node(
                        int(n[best_bin]), float(total[best_bin] / n[best_bin])
                    )


def _bin_edges(
    rows: DataFrame, features: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """For each feature, return the largest finite value in each of up to ``bins`` exact quantile bins."""
    values = rows.select(*(F.col(name).cast("double") for name in features)).unpivot(
        [], features, "feature", "value"
    )
    counts = value_counts(
        values.where(is_finite(F.col("value"))), "value", by=["feature"]
    )
    bin_index = F.expr(f"(2 * running - copies) * {bins} div (2 * total)")
    edge_rows = counts.groupBy("feature", bin_index).max("value").collect()
    return {
        name: sorted(edge for feature, _, edge in edge_rows if feature == name)
        for name in features
    }


def _bin_upper_edge_sql(
    feature: str, edges: Sequence[float], default_sql: str = "double('inf')"
) -> str:
    """Build a SQL binary search for the smallest edge greater than or equal to the feature value."""
    if not edges:
        return default_sql
    middle = len(edges) // 2
    edge = f"{edges[middle]!r}D"
    left_sql = _bin_upper_edge_sql(feature, edges[:middle], edge)
    right_sql = _bin_upper_edge_sql(feature, edges[middle + 1 :], default_sql)
    return f"if(`{feature}` <= {edge}, {left_sql}, {right_sql})"


def _tree_to_sql(tree: Tree, leaf_to_sql: Callable[[str], str], path: str = "") -> str:
    node = tree[path]
    if node.feature is None:
        return leaf_to_sql(path)
    left_sql, right_sql = (
        _tree_to_sql(tree, leaf_to_sql, path + side) for side in "01"
    )
    return f"if(`{node.feature}` <= {node.threshold!r}D, {left_sql}, {right_sql})"


def _compute_histograms(
    cells: DataFrame, features: Sequence[str], trees: list[Tree], sample_ids: list[int]
) -> pd.DataFrame:
    """Compute the row count and target sum per tree, leaf, feature and bin."""
    leaf_assignments_sql = ", ".join(
        f"struct({tree_id} AS _tree, {_tree_to_sql(tree, repr)} AS _path, _sums[{sample_id}] AS _own)"
        for tree_id, (tree, sample_id) in enumerate(zip(trees, sample_ids))
    )
    return (
        cells.selectExpr("*", f"inline(array({leaf_assignments_sql}))")
        .unpivot(["_tree", "_path", "_own"], features, "_feature", "_edge")
        .groupBy("_tree", "_path", "_feature", "_edge")
        .agg(F.expr("sum(_own._n) AS _n"), F.expr("sum(_own._total) AS _total"))
        .toArrow()
        .to_pandas()
    )
