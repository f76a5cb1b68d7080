"""Rankings and running totals that avoid moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.sources.scratch import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, order: Order, weight: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` within each group, and the group's ``total``.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition is summed independently and
    offset by the total weight of the preceding partitions. ``order`` must be unique within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    # After aggregation a group has at most one row per range partition, which bounds the size of these two windows.
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            F.struct(*by, "_range").alias("_slice"),
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn("_slice", F.struct(*by, "_range"))
        .join(offsets, "_slice")
        .select(
            *df.columns,
            (F.col("_offset") + F.sum(weight).over(running_window)).alias("running"),
            "total",
        )
    )


def with_row_numbers(
    df: DataFrame, order: Order, output_col: str = "place", by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. ``order`` must be unique within a group."""
    return (
        with_running_totals(df, order, F.lit(1), by)
        .drop("total")
        .withColumnRenamed("running", output_col)
    )


def top_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order`` with their rank (``place``). Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank (``place``).

    For ``n`` below 1000, Spark limits each group before the shuffle, so no task receives a skewed group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values and optionally the key's row count.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    payload_cols = [name for name in df.columns if name not in (*keys, *order)]
    count_exprs = [F.count("*").alias(count)] if count else []
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *payload_cols)).alias("_winner"), *count_exprs
    )
    return max_rows.select("*", "_winner.*").select(
        *df.columns, *([count] if count else [])
    )
