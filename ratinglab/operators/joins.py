"""Skew-safe joins between a large fact table and dimension tables.

A single movie or user may account for a third of all rows, and the movie and user tables grow with the data. A
dimension table is therefore broadcast only after a size check. Otherwise both sides are shuffled on the join key and a
salt that spreads each hot key across tasks in proportion to its share of the rows. The task count scales with the fact
table so that each task can sort its partition in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    estimate_task_count,
)
from ratinglab.session import get_shuffle_partitions

Keys = str | Sequence[str]

# A key is salted when it alone would fill more than a quarter of an average shuffle partition.
_SLOTS_PER_PARTITION = 4
# Fraction of rows sampled from the key columns to detect hot keys. Affects partitioning only, never the join result.
_PROBE_FRACTION = 0.02
# A key with fewer sampled rows has at most a few thousand rows in total, which a single task can handle.
_FEWEST_PROBED_ROWS = 100
# 2^21 64-bit words give a false positive rate of about 7% for ten million keys.
_BITMAP_BITS = 21
# Prefiltering the facts costs a second scan, so it only pays off if they are this many times larger than the table.
_FACT_BYTES_PER_TABLE_BYTE = 8


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Keys | None = None,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with one or a few rows per key. ``keys`` defaults to all shared columns.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``probe`` to use for hot key detection.
    """
    if keys is None:
        keys = [name for name in facts.columns if name in table.columns]
    return _join(facts, table, _key_list(keys), how, facts if probe is None else probe)


def enrich(facts: DataFrame, *tables: tuple[DataFrame, Keys]) -> DataFrame:
    """Left-join each ``(table, keys)`` pair to ``facts``, which must contain all the join keys.

    Hot keys are detected on the original facts so that no join runs twice. If ``facts`` is small, such as a batch of
    requests, large tables are filtered to its keys instead of being shuffled in full. Broadcastable tables are joined
    last to keep their columns out of the other joins' shuffles.
    """
    joined, output_cols = facts, facts.columns
    for table, keys in tables:
        output_cols = [
            *_key_list(keys),
            *(
                name
                for name in output_cols + table.columns
                if name not in _key_list(keys)
            ),
        ]
    # Column order can only be restored if the names are unique.
    can_reorder = len({name.lower() for name in output_cols}) == len(output_cols)
    for table, keys in sorted(
        tables, key=lambda entry: can_reorder and fits_broadcast(entry[0])
    ):
        keys = _key_list(keys)
        if not fits_broadcast(table) and fits_broadcast(facts):
            filtered_table = table.join(
                F.broadcast(facts.select(*keys).distinct()), keys, "left_semi"
            )
            joined = joined.join(filtered_table, keys, "left")
        else:
            joined = _join(joined, table, keys, "left", probe=facts)
    return (
        joined
        if joined.columns == output_cols
        else joined.select(*(f"`{name.replace('`', '``')}`" for name in output_cols))
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a left ``lookup`` function for use in a loop. ``facts`` is shuffled at most once across all calls."""
    hot_keys = _detect_hot_keys(facts, [key])
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    salted_facts = (
        _salt_facts(facts, hot_keys, [key])
        .repartition(n_partitions, key, "_salt")
        .sortWithinPartitions(key, "_salt")
    )

    def join(table: DataFrame) -> DataFrame:
        if fits_broadcast(table):
            return facts.join(F.broadcast(table), key, "left")
        return salted_facts.join(
            _replicate_per_salt(table, hot_keys, [key]), [key, "_salt"], "left"
        ).drop("_salt")

    salted_facts.persist()
    try:
        yield join
    finally:
        salted_facts.unpersist()


def prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: Keys) -> DataFrame:
    """Filter ``table`` to the keys in ``rows`` without shuffling it. The result may include false positives.

    Keys are hashed into a fixed-size bitmap, so the broadcast size is bounded regardless of key cardinality.
    """
    return _with_key_bitmap(table, rows, keys).where("getbit(_bits, _bit) = 1")[
        table.columns
    ]


def sparse_lookup(facts: DataFrame, table: DataFrame, keys: Keys) -> DataFrame:
    """Run a left ``lookup`` on stored facts. If the table is much smaller, shuffle only ``prefilter_by_keys`` matches."""
    if fits_broadcast(table) or _FACT_BYTES_PER_TABLE_BYTE * estimated_bytes(
        table
    ) > estimated_bytes(facts):
        return lookup(facts, table, keys)
    with_bitmap = _with_key_bitmap(facts, table, keys)
    may_match = F.expr("getbit(_bits, _bit) <=> 1")
    candidates, unmatched = (
        with_bitmap.where(condition)[facts.columns]
        for condition in (may_match, ~may_match)
    )
    return lookup(candidates, table, keys, probe=facts).unionByName(
        unmatched, allowMissingColumns=True
    )


def hot_key_threshold(spark: SparkSession, n_rows: int) -> float:
    """Return the row count above which a key is hot in a table of ``n_rows``, for callers that have key counts."""
    return max(
        n_rows / (_SLOTS_PER_PARTITION * get_shuffle_partitions(spark)),
        _FEWEST_PROBED_ROWS / _PROBE_FRACTION,
    )


def split_by_hot_keys(facts: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``facts`` into rows that are safe to partition by ``key`` and hot key rows (None if no key is hot)."""
    hot_keys = _detect_hot_keys(facts, [key])
    if not hot_keys.num_rows:
        return facts, None
    # Hashing also handles null and struct keys. A collision only causes all rows of one extra key to be treated as hot.
    hashes = (
        facts.sparkSession.createDataFrame(hot_keys)
        .select(F.xxhash64(f"_hot_{key}"))
        .collect()
    )
    is_hot = F.xxhash64(key).isin([value for (value,) in hashes])
    return facts.where(~is_hot), facts.where(is_hot)


def _key_list(keys: Keys) -> list[str]:
    if not keys:
        raise ValueError("A lookup needs at least one key column.")
    return [keys] if isinstance(keys, str) else list(keys)


def _join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, probe: DataFrame
) -> DataFrame:
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), keys, how)
    hot_keys = _detect_hot_keys(probe, keys)
    if hot_keys.num_rows:
        facts = _salt_facts(facts, hot_keys, keys)
        table = _replicate_per_salt(table, hot_keys, keys)
        keys = [*keys, "_salt"]
    if n_tasks := estimate_task_count(probe):
        facts = facts.repartition(n_tasks, *keys)
        table = table.repartition(n_tasks, *keys)
    joined = facts.join(table, keys, how)
    return joined.drop("_salt") if hot_keys.num_rows else joined


def _with_key_bitmap(table: DataFrame, rows: DataFrame, keys: Keys) -> DataFrame:
    """Add each key's bit index (``_bit``) and word (``_bits``, null if empty) from a bitmap of the keys in ``rows``."""
    key_hash = F.xxhash64(*_key_list(keys))
    source_dtypes = rows.select(*_key_list(keys)).dtypes
    # Align the key types, since equal numbers of different types hash differently.
    mismatched_dtypes = [
        entry
        for entry in table.select(*_key_list(keys)).dtypes
        if entry not in source_dtypes
    ]
    rows = rows.withColumns(
        {key: F.col(key).try_cast(dtype) for key, dtype in mismatched_dtypes}
    )
    position_cols = {
        "_word": F.shiftrightunsigned(key_hash, 64 - _BITMAP_BITS),
        "_bit": F.pmod(key_hash, F.lit(64)).cast("int"),
    }
    bitmap = (
        rows.withColumns(position_cols)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    return table.withColumns(position_cols).join(F.broadcast(bitmap), "_word", "left")


def _salt_facts(facts: DataFrame, hot_keys: pa.Table, keys: list[str]) -> DataFrame:
    # Salting by source partition ID spreads even exact duplicates and is stable across task retries.
    return (
        _with_salt_count(facts, hot_keys, keys)
        .withColumn("_salt", F.expr("pmod(spark_partition_id(), _ways)"))
        .drop("_ways")
    )


def _replicate_per_salt(
    table: DataFrame, hot_keys: pa.Table, keys: list[str]
) -> DataFrame:
    return (
        _with_salt_count(table, hot_keys, keys)
        .withColumn("_salt", F.expr("explode(sequence(0, _ways - 1))"))
        .drop("_ways")
    )


def _detect_hot_keys(facts: DataFrame, keys: list[str]) -> pa.Table:
    """Return the hot keys and their salt counts. Results are cached per table and key columns."""
    keys_df = facts.select(*keys)
    slots = _SLOTS_PER_PARTITION * max(
        get_shuffle_partitions(facts.sparkSession), estimate_task_count(facts) or 0
    )
    plan_hash = keys_df._jdf.queryExecution().optimizedPlan().semanticHash()
    return _probe(_PlanCacheKey(plan_hash, tuple(keys_df.dtypes), keys_df), slots)


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that compares by query plan. A stale hit or hash collision can only affect join performance."""

    plan: int
    types: tuple
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _probe(columns: _PlanCacheKey, slots: int) -> pa.Table:
    """Find hot keys in a sample. Each has over 1/slots of the rows, so fewer than ``slots`` keys are collected."""
    keys = columns.rows.columns
    counts = (
        columns.rows.sample(_PROBE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    salt_count = F.ceil(
        F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * slots
    ).cast("int")
    hot_keys = (
        counts.where(F.col("_rows") >= _FEWEST_PROBED_ROWS)
        .withColumn("_ways", salt_count)
        .where("_ways > 1")
    )
    return hot_keys.select(
        *(F.col(key).alias(f"_hot_{key}") for key in keys), "_ways"
    ).toArrow()


def _with_salt_count(df: DataFrame, hot_keys: pa.Table, keys: list[str]) -> DataFrame:
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in keys))
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(hot_keys)), join_condition, "left"
    )
    return joined.select(*df.columns, F.expr("coalesce(_ways, 1) AS _ways"))
