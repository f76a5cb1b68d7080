"""Versioned sets of named Parquet tables, published atomically.

    <folder>/00000002-5f3a9c1e/train/        the tables of one version
    <folder>/00000002-5f3a9c1e/holdout/
    <folder>/_published/00000002-5f3a9c1e    an empty commit marker, written last
    <folder>/_compacted/                     compacted batches in the same layout, numbered by the last batch included

Readers only see versions with a commit marker, so a failed write leaves the previous version current. Nothing is ever
overwritten, renamed or deleted. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratinglab.session import concurrently, create_local_table
from ratinglab.sources import folders
from ratinglab.sources.scratch import write_parquet

_MARKERS_DIR = "_published"
_COMPACTED_DIR = "_compacted"


@dataclass(frozen=True)
class Version:
    """A complete set of tables published together."""

    spark: SparkSession
    number: int
    path: str

    def names(self) -> list[str]:
        """List the table names in this version."""
        return folders.list_child_names(self.spark, self.path)

    def read(self, name: str) -> DataFrame:
        """Read the named table from this version."""
        return self.spark.read.parquet(f"{self.path}/{name}")


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions in a folder, oldest first."""
    markers = folders.list_child_names(spark, f"{folder}/{_MARKERS_DIR}")
    return [
        Version(spark, int(marker.split("-")[0]), f"{folder}/{marker}")
        for marker in markers
    ]


def latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return versions[-1]


def save_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    version_number: int | None = None,
    partition_by: Sequence[str] = (),
) -> Version:
    """Publish the tables as ``version_number``, which defaults to the folder's next version."""
    spark = next(iter(tables.values())).sparkSession
    if version_number is None:
        version_number = 1 + max(
            (version.number for version in list_versions(spark, folder)), default=0
        )
    attempt_id = f"{version_number:08d}-{uuid.uuid4().hex[:8]}"
    write = partial(write_parquet, partition_by=partition_by, compression="zstd")
    writes = (
        partial(write, df, f"{folder}/{attempt_id}/{name}")
        for name, df in tables.items()
    )
    concurrently(spark, *writes)
    folders.create_empty_file(spark, f"{folder}/{_MARKERS_DIR}/{attempt_id}")
    return Version(spark, version_number, f"{folder}/{attempt_id}")


def load_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load all tables of the latest version, keyed by name."""
    version = latest_version(spark, folder)
    return {name: version.read(name) for name in version.names()}


def read_appended(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a table across all versions of an append-only folder, where each version adds one batch."""
    compacted, batches = _list_compacted_and_pending(spark, folder)
    paths = [f"{version.path}/{name}" for version in compacted + batches]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_table(spark, [], schema)
    )


def compact_appended(spark: SparkSession, folder: str) -> Version | None:
    """Compact the batches appended since the last call into one version of well-sized files; return None if none exist.

    A long-running stream leaves a folder of small files per batch. ``read_appended`` reads the compacted version
    instead. This is safe to call while the stream runs; the batches are retained for readers that already listed them.
    """
    _, batches = _list_compacted_and_pending(spark, folder)
    if not batches:
        return None
    paths_by_table = {
        name: [f"{batch.path}/{name}" for batch in batches]
        for name in batches[-1].names()
    }
    tables = {
        name: spark.read.parquet(*paths).hint("rebalance")
        for name, paths in paths_by_table.items()
    }
    return save_tables(tables, f"{folder}/{_COMPACTED_DIR}", batches[-1].number)


def _list_compacted_and_pending(
    spark: SparkSession, folder: str
) -> tuple[list[Version], list[Version]]:
    compacted = list_versions(spark, f"{folder}/{_COMPACTED_DIR}")
    return compacted, [
        v
        for v in list_versions(spark, folder)
        if not compacted or v.number > compacted[-1].number
    ]
