"""Distributed k-means on the rows of an arbitrarily tall and wide sparse matrix.

A centroid has an entry for every column, so centroids grow with the data and cannot be broadcast as in MLlib. Instead,
each row block stores the cluster sums for only the columns it uses. In each iteration, only reassigned rows send their
cells to the column blocks and only changed sums are sent back, so shuffle volume falls as the clustering converges.
Distance computation is skipped for a row while centroid drift is below its margin to the second-nearest centroid
(Hamerly 2010). The assignments match Lloyd's algorithm. Random starts run as separate kernels within the same steps.
On large matrices they run sequentially instead, so only one start's sums are stored at a time.

The number of replicated sums grows with the number of blocks and clusters. When the replicas could exceed the matrix
size, the sums are stored once, on the column blocks, and each iteration sends them to the row blocks in batches
(``waves``). In both modes, a link carries sums only for the parent clusters (``family``) of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import closing, nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.errors import ConvergenceError
from ratinglab.matrix.blocked import (
    CHANGES,
    LINKS,
    Arrays,
    Block,
    BlockedAxis,
    BlockedMatrix,
    StateStore,
    select_arrays,
    filter_blocks,
)
from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.matrix.tiles import distances_from_products
from ratinglab.operators.ranking import top_rows_per_group
from ratinglab.session import concurrently, create_local_table
from ratinglab.sources.scratch import checkpoint, discard, materialize

GROUPS = 20
STARTS = 5
# A clustering has converged when at most this fraction of its rows are closer to another cluster's centroid.
RESTLESS_SHARE = 0.009
# Task working memory per id and cluster: one double plus temporaries.
BYTES_PER_GROUP = 24

_MAX_ITERATIONS = 300
# Reassign a row only if its distance improves by more than this, so rounding error cannot cause oscillation.
_MARGIN = 2e-7
_UNASSIGNED = -1
# Recompute the sums after this many deltas, or when a sum shrinks enough for rounding error to become significant.
_MOST_PAGES = 16
_MOST_SHRINKAGE = 1e-6
# Also recompute when the deltas' total size exceeds both this many values and this multiple of the largest delta.
_FEWEST_NUMBERS_TO_MERGE = 20_000_000
_MOST_GROWTH = 2.5
# Starts run together as long as cells * clusters * starts (an upper bound on the stored sums) is within this limit.
_MOST_SUMS_AT_A_TIME = 400_000_000
# links * clusters * starts bounds the replicated sums. Above both of these thresholds, sums are sent in batches.
_MOST_COPIES_PER_CELL = 3
_FEWEST_COPIES_FOR_WAVES = 64_000_000
_ROW_STATE = ("labels", "measured", "lead")

# Forced cluster assignments for one start, mapping row id to label.
SeedAssignments = dict[int, int]


@dataclass(frozen=True)
class KMeansResult:
    """Cluster ``assignments`` (id, group, group_size, distance) with 1-based groups, and the ``costs`` of all starts."""

    assignments: DataFrame
    costs: DataFrame


def kmeans(
    matrix: SparseMatrix | BlockedMatrix, k: int, starts: int = STARTS, seed: int = 1
) -> KMeansResult:
    """Fit ``k`` non-empty clusters (capped at the number of distinct rows) and keep the lowest-cost start."""
    blocked = (
        matrix
        if isinstance(matrix, BlockedMatrix)
        else BlockedMatrix.build(matrix, BYTES_PER_GROUP * k)
    )
    members = blocked.matrix.rows.summary.withColumn("family", F.lit(0))
    with nullcontext() if blocked is matrix else blocked.used_up():
        labelled, costs = run_kmeans_per_parent(blocked, members, 1, k, starts, seed)
    cost_rows = [
        (start + 1, float(cost), start == int(costs.argmin()))
        for start, (cost,) in enumerate(costs)
    ]
    return KMeansResult(
        assignments=labelled.selectExpr(
            "id", "label + 1 AS group", "group_size", "distance"
        ),
        costs=create_local_table(
            members.sparkSession, cost_rows, "start int, cost double, is_best boolean"
        ),
    )


def cluster_both_axes(
    matrix: SparseMatrix, row_groups: int, column_groups: int, seed: int = 1
) -> list[KMeansResult]:
    """Cluster the rows and columns independently, reusing one block layout of the matrix."""
    blocked = BlockedMatrix.build(
        matrix, BYTES_PER_GROUP * max(row_groups, column_groups)
    )
    jobs = [partial(kmeans, blocked, row_groups, seed=seed)]
    jobs.append(partial(kmeans, blocked.transposed(), column_groups, seed=seed))
    with blocked.used_up():
        if matrix.n_cells * (row_groups + column_groups) > _MOST_SUMS_AT_A_TIME:
            return [job() for job in jobs]
        return concurrently(matrix.cells.sparkSession, *jobs)


def run_kmeans_per_parent(
    blocked: BlockedMatrix,
    members: DataFrame,
    n_families: int,
    k: int,
    starts: int,
    seed: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run Lloyd's algorithm within each of several disjoint parent clusters at once.

    ``members`` is the row summary plus a 0-based parent index, ``family``. Returns (id, family, label, group_size,
    distance) from each parent's best ``start``, with 0-based labels, and the costs indexed by start and parent.
    """
    seeds = _seeds(members, k, starts, seed)
    costs = np.full((starts, n_families), np.inf)
    results = []
    starts_per_pass = max(
        1, _MOST_SUMS_AT_A_TIME // max(1, blocked.matrix.n_cells * n_families * k)
    )
    for offset in range(0, starts, starts_per_pass):
        start_slice = slice(offset, offset + starts_per_pass)
        block_batches = _waves(blocked, len(seeds[start_slice]) * n_families * k)
        create_runs = (
            partial(_BatchedLloydRuns, block_batches) if block_batches else _LloydRuns
        )
        with StateStore(blocked.rows) as sums, closing(
            create_runs(blocked, sums, members, (n_families, k), seeds[start_slice])
        ) as runs:
            costs[start_slice] = runs.run()
            best_mask = np.arange(starts)[start_slice, None] == costs.argmin(axis=0)
            if best_mask.any(axis=0).all():
                discard(*results)
                results = []
            if best_mask.any():
                results.append(
                    materialize(
                        runs.measure(best_mask).withColumn(
                            "start", F.col("start") + offset
                        )
                    )
                )
    if len(results) == 1:
        return results[0], costs
    is_best = F.col("start") == F.get(F.lit(costs.argmin(axis=0)), "family")
    best_assignments = materialize(reduce(DataFrame.union, results).where(is_best))
    discard(*results)
    return best_assignments, costs


class _LloydRuns:
    """Lloyd's algorithm for a set of starts, tracking ``costs`` and convergence (``over``) per start and parent.

    The state store's first page holds each row's parent and squared norm; the remaining pages are deltas that add up
    to the cluster sums. The driver only tracks cluster sizes, squared norms of the sums and the latest centroid drift.
    """

    def __init__(
        self,
        blocked: BlockedMatrix,
        sums: StateStore,
        members: DataFrame,
        shape: tuple,
        seeds: list[SeedAssignments],
    ):
        self._columns = blocked.columns
        self._sums = sums
        self._shape = shape
        self._starts = len(seeds)
        init_kernels = (
            partial(_init_seed_clusters, shape, start_seeds, not start)
            for start, start_seeds in enumerate(seeds)
        )
        self._state = checkpoint(
            blocked.rows.start(members.select("id", "family", "energy"), *init_kernels)
        )
        sums.add(self._state, "family", "energy")
        self._routes = StateStore(blocked.columns)
        if shape[0] > 1:
            parent_masks = select_arrays(
                sums.axis.step(
                    select_arrays(self._state, "labels"),
                    partial(_build_parent_masks, shape[0]),
                ),
                LINKS,
            )
            self._routes.add(
                checkpoint(blocked.columns.step(parent_masks, _store_parent_masks)),
                "served",
            )
            self._columns = self._routes.axis
        self._open_sums()
        self._seeded = self._sizes > 0
        self.over = ~self._seeded.any(axis=2)
        self.costs = np.where(self.over, 0.0, np.inf)

    def run(self) -> np.ndarray:
        """Iterate until all starts converge and return their costs."""
        for _ in range(_MAX_ITERATIONS):
            if self.over.all():
                return self.costs
            self.iterate()
        raise ConvergenceError(
            f"The groups did not settle in {_MAX_ITERATIONS} iterations."
        )

    def iterate(self) -> None:
        """Evaluate the current assignments and compute the next ones.

        Every start runs to convergence, because one with a higher cost now may still end up with the lowest.
        """
        empty_clusters = self._seeded & (self._sizes == 0) & ~self.over[:, :, None]
        refills = self._refills(empty_clusters)
        precision_lost = (self._squares < _MOST_SHRINKAGE * self._peaks)[
            ~self.over
        ].any()
        needs_compaction = sum(self._page_sizes) > max(
            _FEWEST_NUMBERS_TO_MERGE, _MOST_GROWTH * max(self._page_sizes)
        )
        if (
            precision_lost
            or needs_compaction
            or empty_clusters.any()
            or len(self._page_sizes) >= _MOST_PAGES
        ):
            self._sum_afresh("labels", ~self.over)
        args_per_start = zip(
            self._sizes, self._squares, self._drift, self.over, refills
        )
        kernels = [partial(_reassign, *args) for args in args_per_start]
        self._store(
            *(
                axis.step(state, *kernels)
                for axis, state in self._beside_sums(*_ROW_STATE)
            )
        )
        n_reassigned, row_sq_totals, sizes, cross_terms, delta_squares = self._post(
            "restless", "energies", "sizes", "along", "squares"
        )
        costs = np.sum(
            row_sq_totals - self._squares / np.maximum(self._sizes, 1), axis=2
        ).clip(0)
        converged = (
            n_reassigned.sum(axis=2) <= RESTLESS_SHARE * self._sizes.sum(axis=2)
        ) & ~empty_clusters.any(axis=2)
        self.costs, self.over = (
            np.where(self.over, self.costs, costs),
            self.over | converged,
        )
        self._drift = _drift(
            self._sizes, sizes, self._squares, cross_terms, delta_squares
        )
        self._sizes, self._squares = sizes, (
            self._squares + 2 * cross_terms + delta_squares
        ).clip(0)
        self._peaks = np.maximum(self._peaks, self._squares)

    def measure(self, chosen: np.ndarray) -> DataFrame:
        """Return the last evaluated assignments, with exact distances, for the selected starts and parents."""
        self._sum_afresh("measured", chosen)
        args_per_start = zip(self._sizes, self._squares, chosen)
        kernels = [
            partial(_build_assignment_rows, start, *args)
            for start, args in enumerate(args_per_start)
        ]
        schema = "id bigint, start int, family int, label int, group_size bigint, distance double"
        return self._join(
            *(
                axis.finish(state, schema, *kernels)
                for axis, state in self._beside_sums("measured")
            )
        )

    def close(self) -> None:
        """Delete intermediate data held outside the cluster-sum state store."""
        self._routes.truncate(0)

    def _beside_sums(self, *names: str) -> Iterator[tuple[BlockedAxis, DataFrame]]:
        """Yield all row blocks in one or more batches, each with the named state arrays and access to the sums."""
        yield self._sums.axis, select_arrays(self._state, *names)

    def _store(self, *parts: DataFrame) -> None:
        self._state = checkpoint(*parts)

    def _join(self, *parts: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, parts)

    def _refills(self, empty_clusters: np.ndarray) -> list[SeedAssignments]:
        """Pick a new seed for each empty cluster from the rows in its parent that are farthest from their centroids."""
        new_seeds = [{} for _ in range(self._starts)]
        if empty_clusters.any():
            order = [F.desc("distance"), "id"]
            farthest = top_rows_per_group(
                self.measure(empty_clusters.any(axis=2)),
                ["start", "family"],
                order,
                self._shape[1],
            )
            for row in farthest.collect():
                labels = np.flatnonzero(empty_clusters[row.start, row.family])
                if row.place <= len(labels):
                    new_seeds[row.start][row.id] = int(labels[row.place - 1])
        return new_seeds

    def _sum_afresh(self, labels: str, chosen: np.ndarray) -> None:
        kernels = (
            partial(_send_full_assignments, self._shape, labels, parent_mask)
            for parent_mask in chosen
        )
        self._store(
            self._sums.axis.step(select_arrays(self._state, *_ROW_STATE), *kernels)
        )
        self._sums.truncate(1)
        self._open_sums()

    def _open_sums(self) -> None:
        self._page_sizes = []
        self._sizes, self._squares = self._post("sizes", "squares")
        self._peaks, self._drift = self._squares, np.full_like(self._squares, np.inf)

    def _post(self, *names: str) -> list[np.ndarray]:
        """Apply the stored assignment deltas to the cluster sums and return the named totals for that step."""
        totals = self._enter_moves(select_arrays(self._state, CHANGES, *names), names)
        shape = (self._starts, *self._shape)
        self._page_sizes.append(int(np.sum(totals.get("n_sent", 0))))
        return [
            totals[name].reshape(shape) if totals else np.zeros(shape) for name in names
        ]

    def _enter_moves(self, deltas: DataFrame, names: tuple[str, ...]) -> Arrays:
        aggregated_deltas = self._columns.step(
            deltas, *[partial(_relay, self._shape)] * self._starts
        )
        return self._sums.add_changes(self._state, aggregated_deltas, "n_sent", *names)


class _BatchedLloydRuns(_LloydRuns):
    """Variant that stores the sums on the column blocks and replicates them to disk for one row-block batch at a time."""

    def __init__(self, block_batches: list[range], *args):
        self._waves = block_batches
        self._kept: dict[str, list[DataFrame]] = {}
        super().__init__(*args)

    def close(self) -> None:
        super().close()
        for tables in self._kept.values():
            discard(*tables)

    def _beside_sums(self, *names: str) -> Iterator[tuple[BlockedAxis, DataFrame]]:
        for batch in self._waves:
            kernels = [partial(_send_sums, self._shape, batch)] * self._starts
            batch_sums = self._columns.step(
                select_arrays(self._by_column, "sums"), *kernels
            )
            yield self._sums.axis.part(batch), filter_blocks(
                select_arrays(self._state, *names), batch
            ).union(select_arrays(batch_sums, CHANGES))

    def _store(self, *parts: DataFrame) -> None:
        self._state = self._replace("rows", checkpoint, *parts)

    def _join(self, *parts: DataFrame) -> DataFrame:
        return self._replace("report", materialize, *parts)

    def _enter_moves(self, deltas: DataFrame, names: tuple[str, ...]) -> Arrays:
        reset_sums = not self._page_sizes
        inputs = (
            deltas
            if reset_sums
            else deltas.union(select_arrays(self._by_column, "sums"))
        )
        kernels = [
            partial(_update_cluster_sums, math.prod(self._shape), reset_sums)
        ] * self._starts
        self._by_column = self._replace(
            "columns", checkpoint, self._columns.step(inputs, *kernels)
        )
        return self._columns.totals(self._by_column, *names)

    def _replace(
        self, key: str, store: Callable[[DataFrame], DataFrame], *parts: DataFrame
    ) -> DataFrame:
        """Store a table's parts sequentially, then delete the previous table stored under ``key``."""
        previous_parts, self._kept[key] = self._kept.get(key, []), [
            store(part) for part in parts
        ]
        discard(*previous_parts)
        return reduce(DataFrame.union, self._kept[key])


def _waves(blocked: BlockedMatrix, width: int) -> list[range]:
    """Split the row blocks into batches large enough to use all cores. Return [] if all replicated sums fit at once."""
    n_copies = blocked.n_links * width
    max_copies = _MOST_COPIES_PER_CELL * blocked.matrix.n_cells
    if n_copies <= max(max_copies, _FEWEST_COPIES_FOR_WAVES):
        return []
    n_blocks = blocked.rows.n_blocks
    n_cores = blocked.matrix.cells.sparkSession.sparkContext.defaultParallelism
    n_batches = min(math.ceil(n_copies / max_copies), max(n_blocks // n_cores, 1))
    return [
        range(*bounds)
        for bounds in pairwise(i * n_blocks // n_batches for i in range(n_batches + 1))
    ]


def _drift(old_sizes, new_sizes, squares, cross_terms, delta_squares) -> np.ndarray:
    """Upper-bound each centroid's drift using the squared norms of its old sum and delta, and their dot product."""
    new_scale = 1 / np.maximum(new_sizes, 1)
    scale_diff = new_scale - 1 / np.maximum(old_sizes, 1)
    sq_drift = (1 + _MOST_SHRINKAGE) * (
        scale_diff**2 * squares + new_scale**2 * delta_squares
    ) + 2 * scale_diff * new_scale * cross_terms
    return np.select(
        [new_sizes == 0, old_sizes == 0], [0.0, np.inf], np.sqrt(sq_drift.clip(0))
    )


def _seeds(members: DataFrame, k: int, starts: int, seed: int) -> list[SeedAssignments]:
    """Uniformly sample up to k distinct rows per start and parent.

    Distance weighting, as in k-means++, would pick the few rows with very large norms and produce singleton clusters.
    """
    distinct_rows = members.groupBy("family", "fingerprint").agg(
        F.expr("min(id) AS id")
    )
    candidates = distinct_rows.selectExpr(
        "*", f"explode(sequence(0, {starts - 1})) AS start"
    )
    sampled = top_rows_per_group(
        candidates,
        ["start", "family"],
        [F.xxhash64("id", "start", F.lit(seed)), "id"],
        k,
    ).collect()
    return [
        {row.id: row.place - 1 for row in sampled if row.start == start}
        for start in range(starts)
    ]


def _init_seed_clusters(
    shape: tuple[int, int],
    seeds: SeedAssignments,
    is_first: bool,
    block: Block,
    members: Arrays,
) -> Arrays:
    """Row kernel: initialise with only the seeds assigned. The first start also emits the arrays shared by all starts."""
    unassigned = np.full(len(block.ids), _UNASSIGNED, np.int32)
    family = members["family"].astype(np.int32)
    labels = _apply_seed_assignments(block, unassigned, seeds)
    state = {
        "labels": labels,
        "measured": unassigned,
        "lead": np.zeros(len(labels), np.float32),
    }
    shared = {"family": family, "energy": members["energy"]} if is_first else {}
    return (
        state
        | shared
        | _send_assignment_deltas(block, family, unassigned, labels, shape)
    )


def _send_full_assignments(
    shape: tuple[int, int], labels: str, chosen: np.ndarray, block: Block
) -> Arrays:
    """Row kernel: send every row of the selected parents as if it were newly assigned to its cluster."""
    family = block.held("family")
    selected_labels = np.where(chosen[family], block[labels], _UNASSIGNED)
    return _send_assignment_deltas(
        block,
        family,
        np.full_like(selected_labels, _UNASSIGNED),
        selected_labels,
        shape,
    )


def _build_parent_masks(n_families: int, block: Block) -> Arrays:
    """Row kernel: build a bitmask per link marking the parents that its rows belong to."""
    return {
        LINKS: np.packbits(
            block.reached_places(block.held("family"), n_families), axis=1
        )
    }


def _store_parent_masks(block: Block) -> Arrays:
    return {"served": block[LINKS]}


def _mask_unused_sums(
    shape: tuple[int, int], block: Block, links: np.ndarray
) -> np.ndarray:
    """On a column block, zero out the sums that none of a link's destination rows will read."""
    if shape[0] > 1:
        links.reshape(-1, *shape)[
            np.unpackbits(block.held("served"), axis=1, count=shape[0]) == 0
        ] = 0.0
    return links


def _relay(shape: tuple[int, int], block: Block) -> Arrays:
    """Column kernel: aggregate the deltas to each cluster sum and send them back with their squared norms."""
    deltas = block.gather(block.changes(math.prod(shape)))
    links = _mask_unused_sums(shape, block, block.scatter(deltas))
    squares = np.einsum("cg,cg->g", deltas, deltas)
    return {
        CHANGES: links,
        "squares": squares,
        "n_sent": np.array([np.count_nonzero(links)]),
    }


def _update_cluster_sums(width: int, afresh: bool, block: Block) -> Arrays:
    """Column kernel: aggregate deltas as in ``_relay``, but store the sums on the column block."""
    deltas = block.gather(block.changes(width))
    return {
        "sums": deltas if afresh else block["sums"] + deltas,
        "squares": np.einsum("cg,cg->g", deltas, deltas),
    }


def _send_sums(shape: tuple[int, int], wave: range, block: Block) -> Arrays:
    return {
        CHANGES: _mask_unused_sums(shape, block, block.scatter_to(wave, block["sums"]))
    }


def _reassign(
    sizes: np.ndarray,
    squares: np.ndarray,
    drift: np.ndarray,
    over: np.ndarray,
    refills: SeedAssignments,
    block: Block,
) -> Arrays:
    """Row kernel: save the current labels as ``measured`` and reassign each row to its nearest centroid.

    A row's ``lead`` is a lower bound on how much closer its assigned centroid is than any other. Rows whose parent has
    converged for this start keep their previous result.
    """
    family = block.held("family")
    labels = block["labels"]
    row_sq_norms = block.held("energy")
    sorted_drift = np.sort(np.pad(drift, ((0, 0), (0, 1))), axis=1)
    max_other_drift = np.where(
        drift == sorted_drift[:, -1:], sorted_drift[:, -2:-1], sorted_drift[:, -1:]
    )
    margin_loss = (drift + max_other_drift)[family, labels]
    needs_check = (block["lead"] <= margin_loss) & ~over[family]
    margin = block["lead"] - np.where(block["lead"] > margin_loss, margin_loss, 0.0)

    dots, distances = _distances_to_means(block, needs_check, labels, sizes, squares)
    row_indices = np.arange(len(dots))
    old_labels = labels[needs_check]
    old_distances = np.where(
        old_labels == _UNASSIGNED, np.inf, distances[row_indices, old_labels]
    )
    new_labels = np.where(
        old_distances > distances.min(axis=1) + _MARGIN,
        distances.argmin(axis=1),
        old_labels,
    )
    new_distances, distances[row_indices, new_labels] = (
        distances[row_indices, new_labels],
        np.inf,
    )
    margin[needs_check] = distances.min(axis=1) - new_distances
    nearest_labels = labels.copy()
    nearest_labels[needs_check] = new_labels
    final_labels = _apply_seed_assignments(block, nearest_labels, refills)

    def sum_by_cluster(
        rows: np.ndarray, cluster_labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            family[rows] * sizes.shape[1] + cluster_labels[rows], weights, sizes.size
        ).astype(np.float64)

    def sum_reassigned_dots(cluster_labels: np.ndarray) -> np.ndarray:
        rows = (final_labels != labels) & (cluster_labels != _UNASSIGNED)
        return sum_by_cluster(
            rows, cluster_labels, dots[rows[needs_check], cluster_labels[rows]]
        )

    # An unassigned row counts as infinitely many reassignments, which prevents its parent from converging.
    n_reassigned = sum_by_cluster(
        needs_check,
        nearest_labels,
        np.where(np.isinf(old_distances), np.inf, new_labels != old_labels),
    )
    totals = {
        "restless": n_reassigned,
        "energies": sum_by_cluster(
            ~over[family], nearest_labels, row_sq_norms[~over[family]]
        ),
    }
    totals["along"] = sum_reassigned_dots(final_labels) - sum_reassigned_dots(labels)
    evaluated_labels = np.where(over[family], block["measured"], labels)
    state = {
        "labels": final_labels,
        "measured": evaluated_labels,
        "lead": np.nextafter(margin.astype(np.float32), np.float32(0)),
    }
    return (
        state
        | totals
        | _send_assignment_deltas(block, family, labels, final_labels, sizes.shape)
    )


def _build_assignment_rows(
    start: int, sizes: np.ndarray, squares: np.ndarray, chosen: np.ndarray, block: Block
) -> dict:
    rows = chosen[block.held("family")]
    family = block.held("family")[rows]
    labels = block["measured"][rows]
    _, distances = _distances_to_means(block, rows, block["measured"], sizes, squares)
    return {
        "id": block.ids[rows],
        "start": np.full_like(family, start),
        "family": family,
        "label": labels,
        "group_size": sizes[family, labels],
        "distance": distances[np.arange(len(labels)), labels],
    }


def _distances_to_means(
    block: Block,
    rows: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    squares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected rows' dot products with cluster sums and distances to centroids (inf for empty clusters)."""
    family = block.held("family")[rows]
    labels = labels[rows]
    divisors = np.maximum(sizes, 1.0)
    dots = np.zeros((len(family), sizes.shape[1]))
    if len(family):
        sums = block.changes(sizes.size).reshape(-1, *sizes.shape)
        for parent in np.flatnonzero(np.bincount(family)):
            dots[family == parent] = block.gather_for(
                rows & (block.held("family") == parent), sums[:, parent]
            )
    sq_norms = block.held("energy")[rows, None], (squares / divisors**2)[family]
    distances = distances_from_products(dots / divisors[family], *sq_norms)
    distances[sizes[family] == 0] = np.inf
    # A singleton cluster's row is its centroid, so force the distance to 0 regardless of accumulated rounding error.
    singletons = np.flatnonzero((labels != _UNASSIGNED) & (sizes[family, labels] == 1))
    distances[singletons, labels[singletons]] = 0.0
    return dots, distances


def _apply_seed_assignments(
    block: Block, labels: np.ndarray, seeds: SeedAssignments
) -> np.ndarray:
    labels = labels.copy()
    for position in np.flatnonzero(np.isin(block.ids, np.fromiter(seeds, np.int64))):
        labels[position] = seeds[block.ids[position]]
    return labels


def _send_assignment_deltas(
    block: Block,
    family: np.ndarray,
    old_labels: np.ndarray,
    new_labels: np.ndarray,
    shape: tuple[int, int],
) -> Arrays:
    """Compute the new cluster sizes and send each cluster's delta (added minus removed rows) to the column blocks."""
    width = shape[0] * shape[1]
    old_clusters, new_clusters = (
        np.where(labels == _UNASSIGNED, _UNASSIGNED, family * shape[1] + labels)
        for labels in (old_labels, new_labels)
    )
    sizes = np.bincount(new_clusters[new_clusters != _UNASSIGNED], minlength=width)
    return {
        "sizes": sizes,
        CHANGES: block.scatter_moves(old_clusters, new_clusters, width),
    }
