"""Group large numbers of small integer records, such as one record per word of a corpus.

Stored as individual Spark rows, these records would be several times the size of the text. Instead, each task emits one
compressed columnar block per bucket, and Spark shuffles and groups the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratinglab.llm.text import run_starts
from ratinglab.matrix.arrays import group_by_index

BLOCK_SCHEMA = "bucket int, n_records int, widths binary, as_gaps boolean, data binary"
Columns = Sequence[np.ndarray]

# Target bucket size. At this size, a bucket's arrays use about 100-200 MB.
_RECORDS_PER_BUCKET = 1 << 20


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return the number of buckets needed to limit bucket size and use all cores."""
    return max(
        math.ceil(n_records / _RECORDS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )


def to_blocks(buckets: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Encode records as ``BLOCK_SCHEMA`` rows, preserving order within each bucket. Omitted columns decode as 0."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = run_starts(buckets)
    first_column = columns[0][order].astype(np.uint64)
    # Delta-encode the first column if it is sorted.
    if delta_encoded := bool(np.all(columns[0][1:] >= columns[0][:-1])):
        previous = np.roll(first_column, 1)
        previous[starts] = 0
        first_column -= previous
    # Store bytes of equal significance together (byte shuffling) so that small integers compress well.
    planes = [
        _byte_planes(first_column),
        *(_byte_planes(column[order]) for column in columns[1:]),
    ]
    stacked = np.concatenate(planes)
    sizes = np.diff(starts, append=len(buckets))
    codec = pa.Codec("zstd", 1)
    data = [
        codec.compress(stacked[:, start : start + n].tobytes(), asbytes=True)
        for start, n in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[starts], pa.int32()),
            "n_records": pa.array(sizes, pa.int32()),
            "widths": pa.array([bytes(map(len, planes))] * len(data), pa.binary()),
            "as_gaps": pa.array([delta_encoded] * len(data), pa.bool_()),
            "data": pa.array(data, pa.binary()),
        }
    )


def reduce_by_bucket(
    blocks: DataFrame,
    n_buckets: int,
    n_columns: int,
    reducer: Callable[[int, Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``reducer(bucket, columns)`` on every bucket, including empty ones, passing its records as uint64 arrays."""

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            reducer(group["bucket"][0].as_py(), _from_blocks(group, n_columns))
        )

    bucket_ids = blocks.sparkSession.range(n_buckets, numPartitions=1)
    empty_blocks = bucket_ids.selectExpr("int(id)", "0", "X''", "false", "X''")
    return group_by_index(blocks.union(empty_blocks), "bucket", n_buckets).applyInArrow(
        reduce_group, schema
    )


def sum_by_key(
    keys: Columns, values: Columns, sort_key: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sort records by ``sort_key`` and sum the values of consecutive records with equal keys."""
    return sum_in_order(keys, values, np.argsort(sort_key))


def sum_in_order(
    keys: Columns, values: Columns, order: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Reorder records by the indices in ``order`` and sum the values of consecutive records with equal keys."""
    keys = [key[order] for key in keys]
    starts = run_starts(*keys)
    return [key[starts] for key in keys], [
        np.add.reduceat(value[order], starts, dtype=np.uint64) for value in values
    ]


def _byte_planes(column: np.ndarray) -> np.ndarray:
    unsigned = column.astype("<u8", copy=False)
    width = math.ceil(int(unsigned.max(initial=0)).bit_length() / 8)
    return np.ascontiguousarray(
        unsigned.view(np.uint8).reshape(len(column), 8)[:, :width].T
    )


def _from_blocks(blocks: pa.Table, n_columns: int) -> list[np.ndarray]:
    sizes = blocks["n_records"].to_pylist()
    layouts = blocks["widths"].to_pylist()
    planes = np.zeros((8 * n_columns, sum(sizes)), np.uint8)
    plane_indices = {
        layout: [
            8 * column + byte
            for column, width in enumerate(layout)
            for byte in range(width)
        ]
        for layout in set(layouts)
    }
    codec, n_decoded = pa.Codec("zstd"), 0
    for size, layout, data in zip(sizes, layouts, blocks["data"]):
        if plane_indices[layout]:
            block = np.frombuffer(
                codec.decompress(data.as_buffer(), size * sum(layout)), np.uint8
            )
            planes[plane_indices[layout], n_decoded : n_decoded + size] = block.reshape(
                -1, size
            )
        n_decoded += size
    columns = [np.zeros(n_decoded, "<u8") for _ in range(n_columns)]
    for plane_index in set().union(*plane_indices.values()):
        columns[plane_index // 8].view(np.uint8)[plane_index % 8 :: 8] = planes[
            plane_index
        ]
    for segment, delta_encoded in zip(
        np.split(columns[0], np.cumsum(sizes)), blocks["as_gaps"].to_pylist()
    ):
        if delta_encoded:
            np.cumsum(segment, out=segment)
    return columns
