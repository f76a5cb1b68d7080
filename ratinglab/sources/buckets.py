"""Tables bucketed by key hash, so that point lookups avoid a full scan.

    <table>/_bucket=0/        rows whose slot (the leading bits of the key hash) is in [0, 131072)
    <table>/_bucket=131072/   rows from slot 131072 up to, but excluding, the next bucket's first slot

Rows are sorted by slot within each file, which also lets Parquet skip most of a large bucket. The hash covers all key
columns, so the rows of a hot user or movie are distributed across all buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.sizing import estimated_bytes
from ratinglab.session import get_shuffle_partitions
from ratinglab.sources.folders import list_child_names

BUCKET_COLUMN = "_bucket"

_SLOT_COLUMN = "_slot"
_SLOT_BITS = 24
_MIN_BYTES_PER_FILE = 1 << 20
_MAX_BUCKETS = 4096


def partition_into_buckets(
    df: DataFrame, keys: Sequence[str], n_buckets: int | None = None
) -> DataFrame:
    """Repartition and sort for a write partitioned by ``BUCKET_COLUMN``; data size sets the default bucket count."""
    n_files = min(
        math.ceil(estimated_bytes(df) / _MIN_BYTES_PER_FILE) or 1,
        get_shuffle_partitions(df.sparkSession),
    )
    n_buckets = n_buckets or min(n_files, _MAX_BUCKETS)
    slots_per_bucket, slots_per_file = (
        math.ceil(2**_SLOT_BITS / n) for n in (n_buckets, n_files)
    )
    return (
        df.withColumn(_SLOT_COLUMN, _slot(keys))
        .repartitionById(n_files, F.expr(f"int({_SLOT_COLUMN} div {slots_per_file})"))
        .withColumn(
            BUCKET_COLUMN, F.col(_SLOT_COLUMN) - F.col(_SLOT_COLUMN) % slots_per_bucket
        )
        .sortWithinPartitions(BUCKET_COLUMN, _SLOT_COLUMN)
    )


def get_key_slots(keys_df: DataFrame) -> list[int] | None:
    """Return the keys' distinct slots, or None if too many for bucket pruning. Keys must have their stored types."""
    slots = (
        keys_df.select(_slot(keys_df.columns))
        .distinct()
        .limit(_MAX_BUCKETS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    return slots if len(slots) <= _MAX_BUCKETS else None


def read_buckets(
    spark: SparkSession, path: str, schema: str, slots: Sequence[int] | None = None
) -> DataFrame:
    """Read a bucketed table, or at least its rows in ``slots``. Files in pruned buckets are never listed."""
    reader = spark.read.schema(f"{schema}, {_SLOT_COLUMN} int").option(
        "recursiveFileLookup", True
    )
    names = [] if slots is None else list_child_names(spark, path)
    start_slots = sorted(
        int(name.removeprefix(f"{BUCKET_COLUMN}="))
        for name in names
        if name.startswith(BUCKET_COLUMN)
    )
    if not start_slots:
        return reader.parquet(path).drop(_SLOT_COLUMN)
    buckets = {
        start_slots[bisect_right(start_slots, slot) - 1] for slot in slots
    } or start_slots[:1]
    df = reader.parquet(
        *(f"{path}/{BUCKET_COLUMN}={bucket}" for bucket in sorted(buckets))
    )
    return df.where(f"{_SLOT_COLUMN} IN ({', '.join(map(str, [-1, *slots]))})").drop(
        _SLOT_COLUMN
    )


def _slot(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(_SLOT_COLUMN), *keys), 64 - _SLOT_BITS
    ).cast("int")
