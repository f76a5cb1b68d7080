"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratinglab.llm.text import SLICE_BYTES, lengths_to_offsets, slice_bounds
from ratinglab.sources.scratch import materialize

Kernel = Callable[..., Sequence]

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_BROADCAST_ROWS = 1_000_000
_SMALL_BATCH_BYTES = 2 << 20


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_working_{uuid.uuid4().int}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets ``MAX_BATCH_BYTES_KEY``.

    Spark's default is 64 MB, and a task holds three off-heap copies of each batch: the Arrow vectors, the serialized
    bytes and the Python worker's copy. A text larger than the limit is still sent in full.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, _SMALL_BATCH_BYTES)


def annotate(
    docs: DataFrame,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    *input_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from full texts. Only the text and ``input_cols`` are sent to Python.

    ``kernel_factory`` is called once per task. The resulting kernel receives about ``slice_bytes`` of texts per call,
    followed by the ``input_cols``, and returns the new columns.
    """
    output_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_type))

    @F.arrow_udf(output_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for rows in slice_bounds(batch.field(0), slice_bytes):
                columns = zip(kernel(*batch[rows].flatten()), arrow_fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # Python workers are reused across tasks, so release pooled memory that later stages may need.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF nondeterministic to prevent pushdown of filters on its result, which would run the kernel twice.
    result_struct = annotate_batches.asNondeterministic()(
        F.struct(text_or_empty().alias("text"), *input_cols)
    )
    return with_struct_fields(docs, result_struct)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    docs: DataFrame, lookup_df: DataFrame, key: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Null-safe join a lookup table with one row per key. Its columns replace same-named columns in ``docs``.

    Spark broadcasts the table only if it is within the session's threshold, and otherwise splits skewed partitions.
    """
    temp_key = temp_column_name()
    left_df = docs.drop(*(column for column in lookup_df.columns if column != key))
    return left_df.join(
        lookup_df.withColumnRenamed(key, temp_key),
        F.col(key).eqNullSafe(F.col(temp_key)),
        how,
    ).drop(temp_key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table before joining it to texts, adding a broadcast hint if it is within the row limit.

    Avoiding a shuffle of the texts justifies exceeding Spark's usual broadcast threshold. The texts are still shuffled
    if the table has too many rows or the session has broadcast joins disabled.
    """
    materialized = materialize(df)
    can_broadcast = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(materialized)
        if can_broadcast and materialized.count() <= _MAX_BROADCAST_ROWS
        else materialized
    )


def apply_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with only ``input_cols`` accessible by name, and return exactly the columns of ``docs``.

    All other columns pass through under temporary names so that the transform cannot overwrite them.
    """
    aliases = [
        name if name in input_cols else temp_column_name() for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def records_per_text(
    text_indices: np.ndarray, n_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a column with one list of structs per text from flat field arrays sorted by text index."""
    records = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)), records
    )
