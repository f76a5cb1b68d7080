"""Exact complete-linkage clustering for a size-limited matrix block.

Spark computes the distances. Each merge depends on the previous one, so merges run sequentially on the collected
distance matrix, whose size is checked by ``matrix.tiles``. To cluster all users or movies, use ``divisive``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.matrix.tiles import (
    distances_from_products,
    pairwise_distances,
    row_products,
)

# Round distances to this many decimals so summation order cannot affect tie-breaking.
_DECIMALS = 6


class Merge(NamedTuple):
    """A merge of two clusters at ``height`` into one of ``size`` rows. Each is identified by its smallest id's index."""

    height: float
    left: int
    right: int
    size: int


@dataclass(frozen=True)
class Dendrogram:
    """Sorted row ``ids`` and their merges in ascending order of height, with ties broken by smallest id."""

    spark: SparkSession
    ids: np.ndarray
    merges: list[Merge]

    def merge_table(self) -> DataFrame:
        """Return one row per merge with step, left_id, right_id, height and size."""
        heights, left_indices, right_indices, sizes = (
            np.array(self.merges).reshape(-1, 4).T
        )
        columns = {
            "step": np.arange(1, len(self.merges) + 1, dtype=np.int32),
            "left_id": self.ids[left_indices.astype(int)],
            "right_id": self.ids[right_indices.astype(int)],
            "height": heights.copy(),
            "size": sizes.astype(np.int32),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def cut(self, height: float | None = None, count: int | None = None) -> DataFrame:
        """Cut at a height or cluster count. Return id, cluster_id (smallest member id), cluster_size and n_clusters."""
        if (height is None) == (count is None):
            raise ValueError("Give either a height or a count.")
        n_merges = (
            sum(merge.height <= height for merge in self.merges)
            if count is None
            else len(self.ids) - count
        )
        roots = np.arange(len(self.ids))
        for merge in reversed(self.merges[: max(n_merges, 0)]):
            roots[merge.right] = roots[merge.left]
        columns = {
            "id": self.ids,
            "cluster_id": self.ids[roots],
            "cluster_size": np.bincount(roots)[roots].astype(np.int32),
            "n_clusters": np.full(len(roots), len(np.unique(roots)), np.int32),
        }
        return self.spark.createDataFrame(pa.table(columns))


def complete_linkage(
    matrix: SparseMatrix, subset: DataFrame | None = None
) -> Dendrogram:
    """Cluster all rows, or a subset of the row summary, using the maximum pairwise distance between clusters."""
    products = row_products(matrix, subset)
    distances = distances_from_products(
        products.collect(), products.energies[:, None], products.energies
    )
    return Dendrogram(
        matrix.cells.sparkSession,
        products.ids,
        _nearest_neighbour_chain(distances.round(_DECIMALS)),
    )


def cluster_by_max_diameter(matrix: SparseMatrix, diameter: float) -> DataFrame:
    """Return clusters (id, cluster_id, cluster_size) within ``diameter`` that cannot be merged without exceeding it.

    Rows with a norm of at most half the diameter always fit in one cluster, so only the few high-norm rows need
    linkage. The low-norm rows are then added to the largest cluster within range of all of them, or form their own.
    """
    is_high_norm = F.col("energy") > (diameter / 2) ** 2
    high_norm_rows = matrix.rows.summary.where(is_high_norm)
    low_norm_rows = matrix.rows.summary.where(~is_high_norm)
    clusters = complete_linkage(matrix, high_norm_rows).cut(height=diameter)
    distant_pairs = pairwise_distances(
        matrix, only=high_norm_rows, against=low_norm_rows
    ).where(F.col("distance") > diameter)
    excluded_clusters = (
        distant_pairs.selectExpr("id_a AS id")
        .distinct()
        .join(clusters, "id")
        .select("cluster_id")
        .distinct()
    )
    eligible_clusters = clusters.join(excluded_clusters, "cluster_id", "left_anti")
    target_cluster_id = (
        eligible_clusters.orderBy(F.desc("cluster_size"), "cluster_id")
        .limit(1)
        .select("cluster_id")
        .scalar()
    )
    cluster_window = Window.partitionBy("label")
    return (
        matrix.rows.summary.join(clusters, "id", "left")
        .withColumn("label", F.coalesce("cluster_id", target_cluster_id))
        .select(
            "id",
            F.min("id").over(cluster_window).alias("cluster_id"),
            F.count("*").over(cluster_window).alias("cluster_size"),
        )
    )


def _nearest_neighbour_chain(distances: np.ndarray) -> list[Merge]:
    """Build the greedy merge tree in quadratic time with the nearest-neighbour chain algorithm (Murtagh 1983)."""
    np.fill_diagonal(distances, np.inf)
    sizes = np.ones(len(distances), int)
    merges, chain = [], []
    while len(merges) < len(distances) - 1:
        chain = chain or [0]
        nearest = int(distances[chain[-1]].argmin())
        if len(chain) < 2 or nearest != chain[-2]:
            chain.append(nearest)
            continue
        left, right = sorted((chain.pop(), chain.pop()))
        sizes[left] += sizes[right]
        merges.append(
            Merge(float(distances[left, right]), left, right, int(sizes[left]))
        )
        distances[left] = distances[:, left] = np.maximum(
            distances[left], distances[right]
        )
        distances[right] = distances[:, right] = np.inf
    return sorted(merges)
