"""Helpers shared by the tests."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.session import create_local_table
from ratinglab.sources import schemas

SUNDAY = 1_577_577_600
WEEK = 604_800


def data_folder(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def run_jobs(
    spark: SparkSession, jobs: Iterable[Callable], data_dir: str
) -> dict[Callable, Future]:
    """Run jobs concurrently, since small inputs leave most cores idle. Each future re-raises its job's exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within the tolerance."""
    assert actual.column_names == expected.column_names
    assert [_plain(dtype) for dtype in actual.schema.types] == [
        _plain(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sortable_columns = [
        field.name for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(sortable_columns, key=float_columns.__contains__)
    ]
    schema = pa.schema([(field.name, _plain(field.type)) for field in actual.schema])
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=0, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def create_df(
    spark: SparkSession, data: Iterable[tuple], schema: str = schemas.RATINGS
) -> DataFrame:
    """Create a small DataFrame, using the ratings schema by default."""
    return create_local_table(spark, data, schema)


def create_sparse_matrix(spark: SparkSession, values: np.ndarray) -> SparseMatrix:
    """Convert an array to a sparse matrix with indices as ids. Zeros are stored only in the first row and column."""
    stored_mask = values != 0
    stored_mask[0, :] = stored_mask[:, 0] = True
    row_ids, column_ids = np.nonzero(stored_mask)
    cells = spark.createDataFrame(
        pa.table(
            {
                "user_id": row_ids,
                "movie_id": column_ids,
                "residual": values[stored_mask],
            }
        )
    )
    return SparseMatrix.from_cells(cells, "user_id", "movie_id", "residual")


def to_dense_matrix(cells: pa.Table) -> pd.DataFrame:
    """Pivot residuals into a zero-filled user-by-movie matrix, with both axes sorted by id."""
    return cells.to_pandas().pivot_table(
        "residual", "user_id", "movie_id", "mean", fill_value=0.0
    )


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between the rows of two arrays by brute force."""
    return np.array([np.linalg.norm(b - row, axis=1) for row in a]).reshape(
        len(a), len(b)
    )


def create_zip_bytes(
    members: Mapping[str, bytes] | list[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a zip archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan, excluding those upstream of a cached table."""

    def count_exchanges(node) -> int:
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return _sum_stage_metric(spark, action, "inputRecords")


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records its tasks write."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def count_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks write to tables."""
    return _sum_stage_metric(spark, action, "outputRecords")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    def sum_metric() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stage_ids = (
            stage for stage in stage_ids if tracker.getStageInfo(stage)
        )
        return sum(
            getattr(context.statusStore().lastStageAttempt(stage), metric)()
            for stage in tracked_stage_ids
        )

    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", group_id := uuid.uuid4().hex
    )
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum_metric()


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate cluster-scale tables."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def _plain(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_list(dtype):
        return pa.list_(_plain(dtype.value_type))
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )
