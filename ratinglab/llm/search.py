"""Exact top-k inner product search, pruned with segment means and standard deviations (Hwang, Han and Ahn 2012).

Split two vectors into segments of length L. Their squared distance is at least the sum over the segments of
L * ((difference of means)^2 + (difference of standard deviations)^2), and shorter segments give a tighter bound. Since
q.x = (|q|^2 + |x|^2 - distance^2) / 2, this gives an upper bound on the inner product. Candidates are filtered by these
bounds from coarse to fine, and only those that could still reach the top k are scored exactly.

Queries are broadcast in fixed-size batches, so the search does not shuffle the candidates. Each task tracks every
query's k-th best score across candidate tiles and emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import is_finite
from ratinglab.operators.ranking import top_rows_per_group
from ratinglab.operators.sizing import repartition_if_small
from ratinglab.sources.scratch import materialize, materialize_and_observe

_MATCHES = "query_id bigint, vec_id bigint, score bigint"
# A score that overflows a long is clamped to this magnitude, and raises an error only if it reaches the result.
_OVERFLOW = 2**63 - 1
# Inner products are exact in double precision as long as the product of the norms is at most this.
_EXACT_UP_TO = 2.0**52
# Tolerance for floating-point error in the upper bounds, relative to the product of the norms.
_ROUNDING = 1e-9
_QUERIES_PER_TILE = 64
_CANDIDATES_PER_TILE = 2048


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (vec_id, embedding) to (vec_id, vector), mapping each component x to floor(scale * x) as a double.

    Drops rows with a null id or vector, or with a scaled component that is null or not finite. Other columns are
    ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < _EXACT_UP_TO, F.floor(x)).otherwise(x)
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall(scaled, is_finite)
    return embeddings.where(is_valid).select("vec_id", quantized.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    segment_lengths: Sequence[int] = (16, 4),
    batch_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, rank, vec_id, score). Both inputs come from ``quantize``.

    Ties go to the smaller vec_id. A query never matches its own id, and gets all candidates if there are fewer than
    ``k``. Shorter or empty vectors are zero-padded. Candidate rows with the same id are ranked individually, while
    query rows with the same id share one ranking. If either input is empty, so is the result. Scores are exact however
    large the components; the job fails only if a returned score does not fit into 64 bits.
    """
    columns = (F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>"))
    with_batch_key = queries.select(
        *columns, F.xxhash64(F.monotonically_increasing_id()).alias("deal")
    )
    queries, (n_queries, max_dim) = materialize_and_observe(
        with_batch_key, F.count("*"), F.max(F.size("vector"))
    )
    width = max_dim or 1
    n_batches = math.ceil(8 * n_queries * (width + 2 * k) / batch_bytes) or 1
    candidates = repartition_if_small(candidates.select(*columns), by=["vec_id"])

    def top_k(matches: DataFrame) -> DataFrame:
        return top_rows_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)

    def search_batch(batch_id: int) -> DataFrame:
        batch_queries = queries.where(F.pmod("deal", F.lit(n_batches)) == batch_id)
        batch = queries.sparkSession.sparkContext.broadcast(batch_queries.toArrow())
        result = materialize(
            top_k(
                candidates.mapInArrow(
                    partial(_search, batch, width, k, segment_lengths), _MATCHES
                )
            )
        )
        batch.destroy()
        return result

    fits = F.col("score").between(1 - _OVERFLOW, _OVERFLOW - 1)
    score = F.when(fits, F.col("score")).otherwise(
        F.raise_error("A score does not fit into 64 bits; lower the scale.")
    )
    ranked = top_k(reduce(DataFrame.union, map(search_batch, range(n_batches))))
    return ranked.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute the mean and standard deviation of each row's segments, scaled by the square root of the segment length.

    The distance between two output rows is a lower bound on the distance between the vectors. The rows have the same
    norms as the vectors, so their inner product is an upper bound on that of the vectors.
    """
    segments = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).reshape(
        len(vectors), -1, length
    )
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class Tile:
    """A block of vectors with their ids, norms and segment statistics."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, segment_lengths: Sequence[int]
    ):
        self.ids = ids
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.levels = [
            segment_statistics(vectors, length) for length in segment_lengths
        ]


class Ranking:
    """Tracks the running top ``k`` candidates for each query in a tile."""

    def __init__(self, queries: Tile, k: int):
        self._queries, self._k = queries, k
        self._best = np.empty((3, 0), np.int64)
        # Thresholds for entering the top k: the k-th score, with the k-th id as the tie-breaker.
        self._floors = np.full((len(queries.ids), 1), -np.inf)
        self._floor_ids = np.zeros((len(queries.ids), 1), int)

    def survivors(self, candidates: Tile) -> np.ndarray:
        """Return the indices of candidates that could enter some query's top k. A bound that overflows never prunes."""
        remaining = np.arange(len(candidates.ids))
        tolerance = _ROUNDING * self._queries.norms[:, None] * candidates.norms.max()
        for query_stats, candidate_stats in zip(
            self._queries.levels, candidates.levels
        ):
            remaining = remaining[
                ~(
                    query_stats @ candidate_stats[remaining].T
                    < self._floors - tolerance
                ).all(axis=0)
            ]
        return remaining

    def offer(self, candidates: Tile) -> None:
        """Score a tile of candidates and merge them into the running top k."""
        queries = self._queries
        remaining = self.survivors(candidates)
        ids = candidates.ids[remaining]
        vectors = candidates.vectors[remaining]
        scores = queries.vectors @ vectors.T
        thresholds = self._floors
        inexact = ~(
            queries.norms[:, None] * candidates.norms[remaining] <= _EXACT_UP_TO
        )
        not_self = queries.ids[:, None] != ids
        eligible = (
            ((scores > thresholds) | (scores == thresholds) & (ids < self._floor_ids))
            & not_self
            & ~inexact
        )
        if np.count_nonzero(eligible) > 2 * self._k * len(eligible):
            eligible &= (
                scores
                >= np.partition(np.where(eligible, scores, -np.inf), -self._k, axis=1)[
                    :, [-self._k]
                ]
            )
        (row, col), (rescore_row, rescore_col) = np.nonzero(eligible), np.nonzero(
            inexact & not_self
        )
        exact = np.fromiter(
            map(_exact_score, queries.vectors[rescore_row], vectors[rescore_col]),
            np.int64,
        )
        self._keep_best(
            [row, ids[col], scores[eligible].astype(np.int64)],
            [rescore_row, ids[rescore_col], exact],
        )

    def matches(self) -> pa.RecordBatch:
        """Return the current top k as (query_id, vec_id, score)."""
        row, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._queries.ids[row], "vec_id": ids, "score": scores}
        )

    def _keep_best(self, *new_matches: list[np.ndarray]) -> None:
        merged = np.hstack([self._best, *new_matches])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best, (row, ids, scores) = (
            merged[:, ranks < self._k],
            merged[:, ranks == self._k - 1],
        )
        self._floors[row, 0], self._floor_ids[row, 0] = scores, ids


def _search(
    queries: Broadcast,
    width: int,
    k: int,
    segment_lengths: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_tiles(table: pa.Table, tile_size: int) -> Iterator[Tile]:
        parts = table.combine_chunks().to_batches(tile_size)
        return (
            Tile(
                p["vec_id"].to_numpy(), _to_matrix(p["vector"], width), segment_lengths
            )
            for p in parts
            if len(p)
        )

    with np.errstate(over="ignore", invalid="ignore"):
        rankings = [
            Ranking(tile, k) for tile in iter_tiles(queries.value, _QUERIES_PER_TILE)
        ]
        for candidates in (
            tile
            for batch in batches
            for tile in iter_tiles(pa.table(batch), _CANDIDATES_PER_TILE)
        ):
            for ranking in rankings:
                ranking.offer(candidates)
    return (ranking.matches() for ranking in rankings)


def _exact_score(query: np.ndarray, vector: np.ndarray) -> int:
    return max(
        -_OVERFLOW,
        min(
            sum(int(a) * int(b) for a, b in zip(query.tolist(), vector.tolist())),
            _OVERFLOW,
        ),
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to the longest query's width. Truncated components would only multiply zeros."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
