from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratinglab.operators.joins import (
    enrich,
    lookup,
    prefilter_by_keys,
    repeated_lookup,
    sparse_lookup,
)
from ratinglab.operators.sizing import fits_broadcast
from tests.support import (
    create_df,
    physical_plan,
    rows,
    count_rows_shuffled,
    setting,
    count_shuffles,
    disable_broadcast_joins,
)


@pytest.fixture
def facts(spark):
    """Create a skewed fact table: a third of the rows are duplicates with one hot key, and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(0, 60_000, numPartitions=32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id % 5) AS other"
    )


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def count_row_occurrences(df):
    return rows(df.groupBy(*df.columns).count())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, table, how):
    with disable_broadcast_joins(spark):
        assert count_row_occurrences(
            lookup(facts, table, "key", how)
        ) == count_row_occurrences(facts.join(table, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(spark, facts, table):
    def get_max_partition_size(df) -> int:
        return (
            df.groupBy(F.spark_partition_id())
            .agg(F.count(F.hash("value")).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    with (
        disable_broadcast_joins(spark),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        assert get_max_partition_size(facts.join(table, "key", "left")) >= 20_000
        assert get_max_partition_size(lookup(facts, table, "key")) < 8_000


def test_only_tables_within_size_threshold_are_broadcast(spark, facts, table):
    large_table = spark.range(10**10).selectExpr("id AS key")
    assert fits_broadcast(table) and not fits_broadcast(large_table)
    assert "hashpartitioning" not in physical_plan(lookup(facts, table, "key"))
    assert "SortMergeJoin [key" in physical_plan(lookup(facts, large_table, "key"))


def test_enrich_performs_star_join(spark, facts, table):
    second_table = table.toDF("other", "second_value")
    expected = facts.join(table, "key", "left").join(second_table, "other", "left")
    with disable_broadcast_joins(spark):
        assert count_row_occurrences(
            enrich(facts, (table, "key"), (second_table, "other"))
        ) == count_row_occurrences(expected)


def test_small_fact_table_prefilters_large_dimension_with_broadcast_semi_join(spark):
    small_facts = create_df(spark, [(3,), (3,), (None,), (-1,)], "key bigint")
    joined = enrich(
        small_facts,
        (spark.range(5_000_000).selectExpr("id AS key", "id * 2 AS value"), "key"),
    )
    assert "LeftSemi, BuildRight" in physical_plan(joined)
    assert rows(joined) == [(None, None), (-1, None), (3, 6), (3, 6)]


def test_repeated_lookup_shuffles_facts_once(spark, facts, table):
    with disable_broadcast_joins(spark), repeated_lookup(facts, "key") as join:
        assert count_row_occurrences(join(table)) == count_row_occurrences(
            facts.join(table, "key", "left")
        )
        assert count_shuffles(join(table.where("key < 500"))) == 1


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_000_000).toDF("key")
    filter_keys = spark.range(0, 2_000_000, 50).toDF("key")
    filtered = prefilter_by_keys(df, filter_keys, "key")
    assert count_shuffles(filtered) == 1
    assert (
        filtered.where("key % 50 = 0").count()
        == 20_000
        > 20 * filtered.where("key % 50 > 0").count()
    )


def test_join_key_defaults_to_common_columns(spark):
    left = create_df(spark, [(1, 2), (1, 3)], "a int, b int")
    assert rows(lookup(left, create_df(spark, [(1, 2, 9)], "a int, b int, c int"))) == [
        (1, 2, 9),
        (1, 3, None),
    ]
    with pytest.raises(ValueError, match="key"):
        lookup(left, spark.range(1))


def test_join_partition_count_scales_with_fact_table_size(
    spark, facts, table, monkeypatch
):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "ratinglab.operators.sizing._STORED_BYTES_PER_TASK", 8 * 60_000 // n_tasks
    )
    with disable_broadcast_joins(spark):
        joined = lookup(facts, table, "key")
        assert count_row_occurrences(joined) == count_row_occurrences(
            facts.join(table, "key", "left")
        )
        assert count_shuffles(joined) == 2
        assert joined.rdd.getNumPartitions() >= n_tasks


def test_broadcast_table_columns_are_not_shuffled(spark, table):
    large_facts = spark.range(3_000_000).selectExpr("id % 900 AS key", "id AS other")
    joined = enrich(
        large_facts,
        (table, "key"),
        (spark.range(5_000_000).selectExpr("id AS other", "id AS wide"), "other"),
    )
    assert joined.columns == ["other", "key", "value", "wide"]
    assert physical_plan(joined).index("BroadcastHashJoin") < physical_plan(
        joined
    ).index("SortMergeJoin")


def test_sparse_lookup_avoids_shuffling_unmatched_facts(spark, facts):
    small_table = spark.range(100, 150).selectExpr(
        "int(id div 2) AS key", "id AS value"
    )
    with disable_broadcast_joins(spark):
        joined = sparse_lookup(facts, small_table, "key")
        assert count_row_occurrences(joined) == count_row_occurrences(
            facts.join(small_table, "key", "left")
        )
        assert count_rows_shuffled(spark, joined.toArrow) < 2000
