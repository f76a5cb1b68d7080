"""NumPy utilities for Spark tasks: sparse matrix multiplication and array serialisation for binary columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ratinglab.session import get_shuffle_partitions

# Maximum number of partial arrays summed by a single task or by the driver.
_FAN_IN = 16
# Elements gathered per chunk in the sparse product; small enough to fit in the CPU cache.
_GATHER_SIZE = 1 << 17
# Entries sorted per batch in the sparse product; each needs about 50 bytes of temporary arrays.
_ENTRIES_PER_BATCH = 1 << 20


def sparse_product(
    targets: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    n_targets: int,
) -> np.ndarray:
    """Compute a sparse-dense product whose row t sums ``weight * vectors[source]`` over the entries with target t.

    Entries with an all-zero source vector are skipped.
    """
    product = np.zeros((n_targets, vectors.shape[1]), vectors.dtype)
    vectors = np.ascontiguousarray(vectors)
    is_nonzero = vectors.any(axis=1)
    for start in range(0, len(targets), _ENTRIES_PER_BATCH):
        nonzero_entries = start + np.flatnonzero(
            is_nonzero[sources[start : start + _ENTRIES_PER_BATCH]]
        )
        order = nonzero_entries[_stable_argsort(targets[nonzero_entries])]
        _add_products(
            product,
            targets[order],
            sources[order],
            weights[order].astype(vectors.dtype),
            vectors,
        )
    return product


def paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each i."""
    dots = np.zeros(len(left_rows))
    chunk_size = max(1, _GATHER_SIZE // max(1, left.shape[1]))
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "iw,iw->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return dots


def splitmix_hash(*columns: np.ndarray | int) -> np.ndarray:
    """Hash each row of integer columns with the SplitMix64 finaliser. Columns after the first may be scalars."""
    hashes = np.full(np.shape(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        hashes += np.asarray(column).astype(np.uint64, copy=False)
        hashes ^= hashes >> 30
        hashes *= 0xBF58476D1CE4E5B9
        hashes ^= hashes >> 27
        hashes *= 0x94D049BB133111EB
        hashes ^= hashes >> 31
    return hashes


def random_vectors(ids: np.ndarray, n_dims: int, seed: int) -> np.ndarray:
    """Generate a uniform random vector per id, with mean 0 and variance 1, determined only by the seed and the id."""
    id_hashes = splitmix_hash(ids, seed)
    return np.column_stack(
        [
            ((splitmix_hash(id_hashes, dim) >> 11) / 2**53 - 0.5) * math.sqrt(12)
            for dim in range(n_dims)
        ]
    )


def pack(array: np.ndarray) -> bytes:
    """Serialise an array with LZ4 compression, so runs of zeros add almost nothing to the shuffle size."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as stream:
        np.save(stream, array, allow_pickle=False)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes | pa.Buffer) -> np.ndarray:
    """Deserialise an array written by ``pack``."""
    with pa.CompressedInputStream(pa.BufferReader(data), "lz4") as stream:
        return np.lib.format.read_array(stream, allow_pickle=False)


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and would otherwise retain memory others need."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_column(vectors: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow ``array<double>`` column."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.astype(np.float64).ravel())


def group_by_index(df: DataFrame, index_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based index column, distributing the groups with ``repartition_by_index``."""
    return repartition_by_index(df, index_col, n_groups).groupBy(index_col)


def repartition_by_index(df: DataFrame, index_col: str, n_groups: int) -> DataFrame:
    """Repartition by a zero-based index column, spreading its values evenly to avoid skew from hash collisions."""
    return df.repartitionById(_partitions_for(df.sparkSession, n_groups), index_col)


def repartition_by_slot(df: DataFrame, index_col: str, n_groups: int) -> DataFrame:
    """Repartition like ``repartition_by_index``, but by hashing an added ``slot`` column, a surrogate for the index.

    Spark preserves hash partitioning across a union, so the resulting DataFrames can be combined without a shuffle.
    """
    n_partitions = _partitions_for(df.sparkSession, n_groups)
    slot = F.get(
        _balanced_slot_keys(df.sparkSession, n_groups, n_partitions), index_col
    )
    return df.withColumn("slot", slot).repartition(n_partitions, "slot")


def sum_packed(
    partials: DataFrame, keys: Sequence[str], n_parts: int, down_to: int = 1
) -> DataFrame:
    """Sum packed arrays (``keys``, part, data) by tree aggregation until at most ``down_to`` parts remain per key."""

    def sum_group(group: pa.Table) -> pa.Table:
        total = sum(unpack(data.as_buffer()) for data in group["data"])
        return (
            group.slice(0, 1)
            .drop_columns("data")
            .append_column("data", pa.array([pack(total)], pa.binary()))
        )

    partials = partials.select(*keys, "part", "data")
    while n_parts > down_to:
        merged = partials.withColumn("part", F.expr(f"int(part div {_FAN_IN})"))
        partials = merged.groupBy(*keys, "part").applyInArrow(
            sum_group, merged.schema.toNullable()
        )
        n_parts = math.ceil(n_parts / _FAN_IN)
    return partials


def collect_sums(
    partials: DataFrame, keys: Sequence[str], n_parts: int
) -> dict[tuple, np.ndarray]:
    """Sum packed arrays (``keys``, part, data) per key and collect them. Intended for a few model-sized arrays."""
    sums: dict[tuple, np.ndarray] = {}
    for *key, _, data in sum_packed(partials, keys, n_parts, down_to=_FAN_IN).collect():
        sums[tuple(key)] = sums.get(tuple(key), 0) + unpack(bytes(data))
    return sums


def _add_products(
    product: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Add the entries' ``sparse_product`` to ``product`` in place. Entries must be sorted by target."""
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    lengths = np.diff(starts, append=len(targets))
    length_order = _stable_argsort(lengths)
    # Group targets by entry count so that each group can be computed as a batch of small matrix products.
    for group in np.split(
        length_order, np.flatnonzero(np.diff(lengths[length_order], prepend=0))
    )[1:]:
        length = lengths[group[0]]
        chunk_size = max(1, _GATHER_SIZE // max(1, length * vectors.shape[1]))
        for chunk_start in range(0, len(group), chunk_size):
            entries = starts[
                group[chunk_start : chunk_start + chunk_size], None
            ] + np.arange(length)
            gathered = vectors.take(sources[entries], axis=0)
            product[targets[entries[:, 0]]] += np.einsum(
                "te,tew->tw", weights[entries], gathered
            )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of values below 2^31. Sorting packed (value, index) keys is several times faster."""
    keys = values.astype(np.int64) << 32 | np.arange(len(values))
    keys.sort()
    return np.bitwise_and(keys, 0xFFFFFFFF, out=keys)


def _partitions_for(spark: SparkSession, n_groups: int) -> int:
    return min(
        n_groups,
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism),
    )


@lru_cache(maxsize=16)
def _balanced_slot_keys(
    spark: SparkSession, n_groups: int, n_partitions: int
) -> Column:
    """Return an array literal of distinct integers that hash to the partitions in round-robin fashion."""
    candidates = spark.range(2 * n_groups + 16 * n_partitions, numPartitions=1)
    partitions = (
        candidates.selectExpr(f"pmod(hash(id), {n_partitions}) AS partition")
        .toArrow()
        .to_pandas()
    )
    return F.lit(
        np.argsort(
            partitions.groupby("partition").cumcount().to_numpy(), kind="stable"
        )[:n_groups]
    )
