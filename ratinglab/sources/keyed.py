"""A merge-on-read table with one current row per key, supporting upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.joins import lookup, prefilter_by_keys
from ratinglab.operators.ranking import greatest_per_key
from ratinglab.session import create_local_table
from ratinglab.sources.buckets import (
    BUCKET_COLUMN,
    partition_into_buckets,
    read_buckets,
    get_key_slots,
)
from ratinglab.sources.scratch import materialize
from ratinglab.sources.versions import Version, list_versions, save_tables

_ALL_ROWS = "rows"
_CHANGED_ROWS = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which each version is either a full snapshot or a delta from the previous version.

    The cost of an upsert is proportional to its batch size. After ``max_pending`` deltas, the next upsert compacts the
    table into a new snapshot to keep reads cheap. Each version is bucketed by key into ``n_buckets`` buckets (by
    default based on data size), so a small lookup or merge reads only the buckets that contain its keys.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    max_pending: int = 16
    n_buckets: int | None = None

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(list_versions(self.spark, self.folder))

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        """Publish ``df``, which must have one row per key, as a full snapshot."""
        self._save(_ALL_ROWS, df, version_number)

    def upsert(self, changes: DataFrame, version_number: int | None = None) -> None:
        """Publish ``changes``, which must have one row per key, updating existing keys and inserting new ones."""
        _, deltas = self._current_versions()
        if len(deltas) < self.max_pending:
            self._save(_CHANGED_ROWS, materialize(changes), version_number)
        else:
            self.replace(self._overlay(self.read(), changes), version_number)

    def read(
        self, up_to: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of version ``up_to``.

        If ``near`` is given, only rows matching its keys are guaranteed to be returned. Other buckets are pruned, and
        nearly all non-matching rows in the remaining buckets are filtered out before any shuffle.
        """
        snapshot, deltas = self._current_versions(up_to)
        keys_df = (
            None if near is None else near.to(self._nothing().select(*self.keys).schema)
        )
        slots = (
            get_key_slots(keys_df)
            if keys_df is not None and (snapshot or deltas)
            else None
        )

        def prefilter(df: DataFrame) -> DataFrame:
            return df if keys_df is None else prefilter_by_keys(df, keys_df, self.keys)

        base_df = (
            prefilter(self._scan(snapshot, _ALL_ROWS, slots))
            if snapshot
            else self._nothing()
        )
        return (
            self._overlay(
                base_df, self._latest(prefilter(self._changes(deltas, slots)))
            )
            if deltas
            else base_df
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Join the stored values onto ``df`` by key. Its join keys may be duplicated, null or unmatched."""
        return lookup(df, materialize(self.read(near=df)), self.keys)

    def written_since(self, version_number: int) -> DataFrame:
        """Return the current rows written after the given version, a superset of the rows changed since then."""
        snapshot, deltas = self._current_versions()
        if snapshot and snapshot.number > version_number:
            return self.read()
        return self._latest(
            self._changes(
                [version for version in deltas if version.number > version_number]
            )
        )

    def _changes(
        self, versions: list[Version], slots: list[int] | None = None
    ) -> DataFrame:
        batches = (
            self._scan(v, _CHANGED_ROWS, slots).withColumn("_order", F.lit(v.number))
            for v in versions
        )
        return reduce(
            DataFrame.union, batches, self._nothing().withColumn("_order", F.lit(0))
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return greatest_per_key(changes, self.keys, ["_order"]).drop("_order")

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` into ``base_df``. Keys are unique on both sides, so the join cannot be skewed."""
        return base_df.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        ).unionByName(changes)

    def _nothing(self) -> DataFrame:
        return create_local_table(self.spark, [], self.schema)

    def _save(self, name: str, df: DataFrame, version_number: int | None) -> None:
        bucketed = partition_into_buckets(
            df.to(self._nothing().schema), self.keys, self.n_buckets
        )
        save_tables(
            {name: bucketed}, self.folder, version_number, partition_by=[BUCKET_COLUMN]
        )

    def _scan(self, version: Version, name: str, slots: list[int] | None) -> DataFrame:
        return read_buckets(self.spark, f"{version.path}/{name}", self.schema, slots)

    def _current_versions(
        self, up_to: int | None = None
    ) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot and the deltas published after it, newest first."""
        deltas = []
        for version in reversed(list_versions(self.spark, self.folder)):
            if up_to is not None and version.number > up_to:
                continue
            if _ALL_ROWS in version.names():
                return version, deltas
            deltas.append(version)
        return None, deltas
