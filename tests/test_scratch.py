from __future__ import annotations

import os
import subprocess
import sys
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.clustering.kmeans import kmeans
from ratinglab.operators.sizing import coalesce_if_small
from ratinglab.sources.scratch import (
    checkpoint,
    discard,
    materialize,
    materialize_and_observe,
    shared_folder,
)
from tests.support import rows, setting

MATERIALIZE_SCRIPT = """
from ratinglab.session import build_session
from ratinglab.sources.scratch import materialize

print(*materialize(build_session("local[1]").range(3)).inputFiles())
"""


def test_local_session_removes_scratch_tables_on_exit(tmp_path):
    # Use an empty Spark config directory to ignore any checkpoint directory set in the machine's defaults.
    env = os.environ | {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)}
    command = [sys.executable, "-c", MATERIALIZE_SCRIPT]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], env=env, text=True, timeout=300
    )
    assert f"{tmp_path}/ratinglab-" in output
    assert not list(tmp_path.glob("ratinglab-*"))


def checkpoints(spark) -> set[Path]:
    shared_folder(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def test_checkpoint_deletes_replaced_checkpoint(spark):
    before = checkpoints(spark)
    first_df = checkpoint(spark.range(3))
    (first_dir,) = checkpoints(spark) - before
    second_df = checkpoint(first_df.selectExpr("id + 1 AS id"), replaces=first_df)
    assert not first_dir.exists()
    assert rows(second_df) == [(1,), (2,), (3,)]


def test_discard_rejects_external_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        discard(external_df)
    assert external_df.count() == 3


def test_small_table_is_coalesced_on_write_with_many_shuffle_partitions(spark):
    def count_by_key(n_rows: int):
        grouped = spark.range(n_rows).groupBy((F.col("id") % 1000).alias("key"))
        return grouped.count().withColumn("partition", F.spark_partition_id())

    small_df = count_by_key(3000)
    large_df = count_by_key(10**9)
    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(5 * (cores := spark.sparkContext.defaultParallelism)),
    ):
        assert coalesce_if_small(small_df) is small_df
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            assert coalesce_if_small(large_df) is large_df
            stored_df, (observed_df, [total]) = materialize(
                small_df
            ), materialize_and_observe(small_df, F.sum("count"))
    assert (
        len(stored_df.inputFiles()) == len(observed_df.inputFiles()) == cores
        and total == 3000
    )
    assert (
        rows(stored_df, "key", "count")
        == rows(observed_df, "key", "count")
        == [(key, 3) for key in range(1000)]
    )
    assert stored_df.select("partition").distinct().count() > 4 * cores


@pytest.mark.parametrize("store", [materialize, checkpoint])
def test_shuffle_files_are_removed_after_materialization(spark, store):
    local_dirs = [
        str(path)
        for path in spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[str]:
        return {
            name
            for local_dir in local_dirs
            for *_, names in os.walk(local_dir)
            for name in names
            if "shuffle_" in name
        }

    before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3, "id")
    stored_df = store(shuffled_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - before
    assert stored_df.count() == 1000
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
