"""Tests for data sources. All input lines and corrupt archives are synthetic."""

from __future__ import annotations

import zipfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from ratinglab.operators.merging import merge_ratings
from ratinglab.sources import schemas, scratch, versions
from ratinglab.sources.keyed import KeyedTable
from tests.support import create_df, rows, count_rows_read

LINE_STATUSES = {
    "1::2::3::4": "ok",
    " 007 :: 2 :: 0.5 :: 999999999999999999 ": "ok",
    "1::2::04.250::0": "ok",
    "": "field_count",
    "1::2::3::4::": "field_count",
    "1,2,3,4": "field_count",
    "1:::2::3::4": "bad_number",
    "1::2::3::4\n": "bad_number",
    "\t1::2::3::4": "bad_number",
    "1::2::.5::4": "bad_number",
    "1::2::NaN::4": "bad_number",
    "1::2::3::-4": "bad_number",
    '"1"::2::3::4': "bad_number",
    "1::2::9::1000000000000000000": "bad_number",
    "1::2::0.49::4": "off_scale",
    f"1::2::{'9' * 400}::4": "off_scale",
}


def test_failed_save_keeps_previous_version_current(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.load_tables(spark, output_dir)
    versions.save_tables({"a": spark.range(2), "b": spark.range(0)}, output_dir)
    with pytest.raises(PySparkException):
        versions.save_tables(
            {"a": spark.range(9), "b": spark.range(1).selectExpr("id / 0")}, output_dir
        )
    assert {
        name: df.count() for name, df in versions.load_tables(spark, output_dir).items()
    } == {"a": 2, "b": 0}
    assert versions.save_tables({"a": spark.range(3)}, output_dir).number == 2
    assert {
        name: df.count() for name, df in versions.load_tables(spark, output_dir).items()
    } == {"a": 3}


def test_upserts_write_only_deltas_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v string", ["k"], max_pending=2)
    assert rows(table.read()) == []
    table.replace(create_df(spark, [(1, "z"), (2, "z")], table.schema))
    for batch in ([(2, "y"), (3, "y")], [(3, None)], [(1, "a")], [(4, "b")]):
        table.upsert(create_df(spark, batch, table.schema))
    assert rows(table.read()) == [(1, "a"), (2, "y"), (3, None), (4, "b")]
    assert rows(table.read(up_to=2)) == [(1, "z"), (2, "y"), (3, "y")]
    written_tables = [
        version.names()[0] for version in versions.list_versions(spark, str(tmp_path))
    ]
    assert written_tables == ["rows", "changes", "changes", "rows", "changes"]


def test_small_lookup_and_merge_prune_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schemas.RATINGS, schemas.PAIR_KEYS, n_buckets=32
    )
    # Skew the data so that one user accounts for a third of the rows.
    columns = (
        "if(id % 3 = 0, 0, id) AS user_id",
        "id AS movie_id",
        "3D AS rating",
        "1L AS ts",
    )
    table.replace(spark.range(32_000, numPartitions=2).selectExpr(*columns))
    bucket_sizes = [
        n
        for _, n in rows(
            versions.load_tables(spark, str(tmp_path))["rows"]
            .groupBy("_bucket")
            .count()
        )
    ]
    assert len(bucket_sizes) == 32 and max(bucket_sizes) < 1200
    batch = create_df(spark, [(0, 3, 5.0, 2), (7, 7, 5.0, 0), (9, 1, 1.0, 2)])
    assert 0 < count_rows_read(spark, lambda: merge_ratings(table, batch)) < 4000
    # The lookup keys have a narrower type than the stored keys.
    lookup_keys = create_df(
        spark,
        [(0, 3), (0, 3), (7, 7), (9, 1), (8, 1), (None, 7)],
        "user_id int, movie_id int",
    )
    assert (
        len(
            [
                path
                for path in table.read(near=lookup_keys).inputFiles()
                if "/rows/" in path
            ]
        )
        <= 5
    )
    assert [row[2] for row in rows(table.lookup(lookup_keys))] == [
        None,
        5.0,
        5.0,
        3.0,
        None,
        1.0,
    ]
    assert rows(table.lookup(lookup_keys.limit(0))) == []
    all_keys = table.read().select(*schemas.PAIR_KEYS)
    assert table.lookup(all_keys).where("rating IS NOT NULL").count() == 32_001


def test_unbucketed_versions_remain_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v string", ["k"])
    versions.save_tables(
        {"rows": create_df(spark, [(1, "a"), (2, "b")], table.schema)}, str(tmp_path)
    )
    table.upsert(create_df(spark, [], table.schema))
    assert rows(table.lookup(create_df(spark, [(2,)], "k int"))) == [(2, "b")]


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_files = [
            get_first_file(df)
            for df in scratch.materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
