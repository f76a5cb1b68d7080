"""Tests for stopping and restarting streaming queries. All events and corrupt archives are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ratinglab.models.additive import fit_model
from ratinglab.sources import folders
from ratinglab.sources.keyed import KeyedTable
from ratinglab.streaming import feed
from tests.support import SUNDAY, WEEK, create_df, rows, count_rows_read, setting

RECEIVED_AT = datetime(2024, 1, 1, 23, tzinfo=UTC)
FIRST_BATCH = [
    (1, 1, 10, 5.0, SUNDAY, RECEIVED_AT),
    (2, 9, 10, 3.0, SUNDAY + 50 * WEEK, RECEIVED_AT),
    (3, 1, 10, 0.0, 5, RECEIVED_AT),
]
# Redeliveries of a valid and an invalid event, and an event that arrives a year late.
SECOND_BATCH = [FIRST_BATCH[0], FIRST_BATCH[2], (4, 1, 10, 2.0, SUNDAY, RECEIVED_AT)]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(create_df(spark, [(1, 10, 4.0, SUNDAY)]))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def simulate_stream_failure(monkeypatch, start_query, fail_after_commit: bool) -> None:
    """Run a streaming query that fails just before or just after committing its next batch's output."""
    create_marker = folders.create_empty_file

    def inject_failure(*args):
        if fail_after_commit:
            create_marker(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(folders, "create_empty_file", inject_failure)
        start_query().awaitTermination()


def test_small_batch_reads_only_matching_buckets_of_running_sums(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "user_id bigint, n bigint", ["user_id"], n_buckets=16
    )
    table.replace(
        spark.range(16_000, numPartitions=2).selectExpr("id AS user_id", "2L AS n")
    )
    batch = create_df(spark, [(7, 1), (-1, 5)], table.schema)
    updated_sums = []
    assert (
        0
        < count_rows_read(
            spark,
            lambda: updated_sums.extend(rows(feed._add_stored_sums(table, batch))),
        )
        < 2500
    )
    assert updated_sums == [(-1, 5), (7, 3)]
