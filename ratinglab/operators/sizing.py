"""Size-based heuristics for broadcasting and partitioning."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.session import get_shuffle_partitions

# Spark creates at most one scan task per 4 MB, so small inputs leave cores idle.
_BYTES_PER_SCAN_TASK = 4 << 20
# Below this size, the shuffle overhead outweighs the gain in parallelism.
_FEWEST_BYTES_TO_SPREAD = 1 << 20
# Up to this size, skew is harmless even if a hot key sends most rows to one task.
_MOST_BYTES_TO_SPREAD = 32 << 20
# With both settings enabled, adaptive query execution (AQE) coalesces small shuffle partitions.
_MERGING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_SHUFFLING_STEP = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|RepartitionByExpression|Sort|Window) ",
    re.MULTILINE,
)
# Merging partitions costs a shuffle, which only pays off if it eliminates most output files.
_FEWEST_PARTITIONS_PER_FILE = 4
# This much Parquet holds about a million ratings, which a task can sort or group in memory.
_STORED_BYTES_PER_TASK = 8 << 20
_MOST_TASKS = 1 << 16
_STORED_BYTES_PER_SLICE = 32 << 20
# Each slice needs a full table scan. At this count, a slice's shuffle data is about the size of the table's files.
_MOST_SLICES = 4
# Spark reports at least this size for a table whose size is unknown.
_UNKNOWN_BYTES = 1 << 56


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, otherwise derived from the inputs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate for a join or aggregate errs on the large side; materialise it first if it is likely to be small.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_if_small(
    df: DataFrame, by: Sequence[str] = ("user_id", "movie_id", "ts")
) -> DataFrame:
    """Repartition a table that is too small for its scan to use all cores, ahead of expensive per-row work.

    Larger tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _FEWEST_BYTES_TO_SPREAD
        <= estimated_bytes(df)
        < min(n_cores * _BYTES_PER_SCAN_TASK, _MOST_BYTES_TO_SPREAD)
    ):
        return df.repartition(n_cores, *by)
    return df


def estimate_task_count(df: DataFrame) -> int | None:
    """Return a task count that bounds the data per task, or None if the inputs are small or of unknown size."""
    n_bytes = (
        _UNKNOWN_BYTES
        if df.isStreaming
        else _input_bytes(df._jdf.queryExecution().analyzed())
    )
    n_tasks = (
        math.ceil(n_bytes / _STORED_BYTES_PER_TASK) if n_bytes < _UNKNOWN_BYTES else 0
    )
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return None
    return min(n_tasks, max(_MOST_TASKS, get_shuffle_partitions(df.sparkSession)))


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size. Assumes there are no hot keys.

    Spark uses a fixed count and coalesces by compressed size, so partitions would grow with the table and spill.
    """
    n_tasks = estimate_task_count(df)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def build_slice_filters(df: DataFrame, key: str) -> list[Column]:
    """Return filters that slice a large table by integer ID, so only one slice's shuffle data is on disk at a time.

    The filters also apply to any other table with the ``key`` column, and assign equal IDs to the same slice.
    """
    n_bytes = _input_bytes(df._jdf.queryExecution().analyzed())
    if not _STORED_BYTES_PER_SLICE < n_bytes < _UNKNOWN_BYTES:
        return [F.lit(True)]
    n_slices = min(math.ceil(n_bytes / _STORED_BYTES_PER_SLICE), _MOST_SLICES)
    return [
        F.expr(f"pmod(xxhash64(try_cast({key} AS bigint)), {n_slices}) = {index}")
        for index in range(n_slices)
    ]


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Merge shuffle partitions before a write if the inputs are small and AQE coalescing is disabled.

    A session tuned for large tables would otherwise write, commit, list and open thousands of tiny files for each
    small table. Upstream stages keep their parallelism. Each partition maps to a single output file, so row order is
    preserved and recomputation cannot move a row to another file.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _MERGING_SETTINGS):
        return df
    plan = df._jdf.queryExecution().analyzed()
    n_files = max(
        math.ceil(_input_bytes(plan) / _BYTES_PER_SCAN_TASK),
        spark.sparkContext.defaultParallelism,
    )
    if n_files * _FEWEST_PARTITIONS_PER_FILE <= get_shuffle_partitions(
        spark
    ) and _SHUFFLING_STEP.search(plan.toString()):
        return df.repartitionById(n_files, F.spark_partition_id())
    return df


def _input_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
