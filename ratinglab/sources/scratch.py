"""Intermediate tables in the cluster's shared checkpoint folder.

Nothing is persisted to executor-local disk or memory, so an executor failure loses only its running tasks. A table's
shuffle files are released as soon as it is written, so they do not accumulate over the steps of a job.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ratinglab.operators.sizing import coalesce_if_small
from ratinglab.session import concurrently
from ratinglab.sources.folders import list_child_names, resolve_path

# Row groups of this size let a later stage read a table with more tasks than wrote it.
_ROWS_PER_ROW_GROUP = 131_072
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
# Per session: the number of writes in progress and the original value of the cleanup setting.
_shuffle_cleanup_state: WeakKeyDictionary[SparkSession, tuple[int, str]] = (
    WeakKeyDictionary()
)
_shuffle_cleanup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return f"{configured_dir or sc.getCheckpointDir()}/{sc.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit. Results must be saved inside the block."""
    folder = new_folder(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem, hadoop_path = resolve_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame, **options) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and read it back. ``options`` are passed to ``write_parquet``.

    This truncates the lineage, gives later joins accurate size statistics and lets later scans prune columns.
    """
    return _write_and_reload(coalesce_if_small(df), options)


def materialize_and_observe(
    df: DataFrame, *metrics: Column, **options
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the values of the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"metric_{i}") for i, metric in enumerate(metrics)]
    # Observe in the write stage, the only stage where a retried task is not double-counted.
    materialized = _write_and_reload(
        coalesce_if_small(df).observe(observation, *aliased_metrics), options
    )
    metric_values = observation.get
    return materialized, [metric_values[f"metric_{i}"] for i in range(len(metrics))]


def discard(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize`` or ``checkpoint`` in this run. They must not be read afterwards."""
    for df in dfs:
        for path in _materialized_paths.pop(df):
            filesystem, hadoop_path = resolve_path(df.sparkSession, path)
            filesystem.delete(hadoop_path, True)


def is_materialized(df: DataFrame) -> bool:
    """Return whether this DataFrame instance owns materialized files and can be passed to ``discard``."""
    return df in _materialized_paths


def transfer_ownership(view: DataFrame, *sources: DataFrame) -> DataFrame:
    """Transfer ownership of the sources' files to a view derived from them, so discarding the view deletes them."""
    _materialized_paths[view] = [
        path for source in sources for path in _materialized_paths.pop(source)
    ]
    return view


def union_materialized(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union materialized DataFrames with the same columns. The result takes ownership of their files."""
    dfs = list(dfs)
    return transfer_ownership(reduce(DataFrame.union, dfs), *dfs)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_folder(spark)
    return concurrently(spark, *(partial(materialize, df) for df in dfs))


def checkpoint(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Truncate the lineage of an iterative job's state with a reliable checkpoint.

    The previous checkpoint, ``replaces``, is deleted once the new one is complete, so a loop never retains more than
    two checkpoints.
    """
    shared_folder(df.sparkSession)
    with _eager_shuffle_cleanup(df.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one with select("*").
        checkpointed = df.select("*").checkpoint()
    _materialized_paths[checkpointed] = [
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    ]
    if replaces is not None:
        discard(replaces)
    return checkpointed


def release_shuffles(cached_df: DataFrame) -> None:
    """Release the shuffle files of a fully cached DataFrame. Spark recomputes them if a cached partition is lost."""
    cache_entry = (
        cached_df.sparkSession._jsparkSession.sharedState()
        .cacheManager()
        .lookupCachedData(cached_df._jdf)
    )
    if cache_entry.isDefined():
        cache_entry.get().cachedRepresentation().cacheBuilder().cachedColumnBuffers().cleanShuffleDependencies(
            False
        )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns. The path must not already exist."""
    # Computed doubles have very high cardinality, so dictionary encoding them is wasted work.
    computed_columns = [
        name for name, dtype in df.dtypes if dtype == "double" and name != "rating"
    ]
    options |= {
        f"parquet.enable.dictionary#{name}": "false" for name in computed_columns
    }
    options["parquet.block.row.count.limit"] = str(_ROWS_PER_ROW_GROUP)
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    # An empty partitioned write produces no data files, so add an empty one for schema inference.
    if partition_by and not any(
        name.startswith(f"{partition_by[0]}=")
        for name in list_child_names(df.sparkSession, path)
    ):
        df.limit(0).write.parquet(path, mode="append")


def _write_and_reload(df: DataFrame, options: dict) -> DataFrame:
    spark = df.sparkSession
    path = f"{_scratch_folder.get() or shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with _eager_shuffle_cleanup(spark):
        write_parquet(df, path, **options)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = [path]
    return materialized


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete a query's shuffle files when it completes instead of at a later garbage collection."""
    with _shuffle_cleanup_lock:
        n_active_writes, original_setting = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _shuffle_cleanup_state[spark] = n_active_writes + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            n_active_writes, original_setting = _shuffle_cleanup_state.pop(spark)
            if n_active_writes > 1:
                _shuffle_cleanup_state[spark] = n_active_writes - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="ratinglab-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
