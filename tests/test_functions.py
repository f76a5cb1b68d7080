from __future__ import annotations

import hashlib
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from ratinglab.functions.genres import genre_list, split_genres
from ratinglab.functions.hashing import bootstrap_count, seeded_hash, uniform
from ratinglab.functions.numeric import (
    clamp,
    is_finite,
    root_mean_square,
    round_for_ranking,
    round_to_step,
)
from ratinglab.functions.validity import is_valid_rating
from ratinglab.functions.weeks import epoch_to_timestamp, nearest_week, utc_date
from tests.support import create_df


def evaluate(spark, expression, values, dtype="double"):
    return [
        row[0]
        for row in create_df(spark, [(value,) for value in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_wednesday_noon_rounds_to_next_sunday(spark):
    timestamps = [947073599, 947073600, 946771200, 0, -43200, -43201, None]
    expected = [946771200, 947376000, 946771200, 259200, 259200, -345600, None]
    assert evaluate(spark, nearest_week("x"), timestamps, "bigint") == expected


def test_nearest_week_is_exact_beyond_double_precision(spark):
    timestamps = [10**18 + 1, -(10**18) - 1]
    expected = [(ts + 43200) // 604800 * 604800 + 259200 for ts in timestamps]
    assert evaluate(spark, nearest_week("x"), timestamps, "bigint") == expected


def test_out_of_range_timestamps_are_null(spark):
    seconds = F.unix_seconds(epoch_to_timestamp("x"))
    timestamps = [0, 253402300799, 253402300800, -1, 2**63 - 1]
    assert evaluate(spark, seconds, timestamps, "bigint") == [
        0,
        253402300799,
        None,
        None,
        None,
    ]


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    assert evaluate(spark, utc_date("x"), timestamps, "timestamp") == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_round_to_step_rounds_ties_to_whole_stars(spark):
    rounded = evaluate(spark, round_to_step(F.col("x")), [-0.1, 0.25, 0.75, 1.25, 1.3])
    assert rounded == [0.0, 0.0, 1.0, 1.0, 1.5] and math.copysign(1, rounded[0]) == 1


def test_rounding_makes_reordered_sums_equal(spark):
    assert evaluate(
        spark, round_for_ranking(F.col("x")), [0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1]
    ) == [0.6, 0.6]


def test_clamp_preserves_null_and_allows_omitted_bound(spark):
    assert evaluate(spark, clamp(F.col("x"), 1, 5), [0.7, 5.2, None]) == [
        1.0,
        5.0,
        None,
    ]
    assert evaluate(spark, clamp(F.col("x"), high=5), [0.7, 5.2]) == [0.7, 5.0]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, is_finite(F.col("x")), values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_rmse_is_null_if_any_error_is_null(spark):
    rmse = root_mean_square(F.col("x"))
    assert evaluate(spark, rmse, [3.0, -4.0]) == [pytest.approx(math.sqrt(12.5))]
    assert evaluate(spark, rmse, [3.0, None]) == evaluate(spark, rmse, []) == [None]


def test_genres_are_deduplicated_but_not_normalized(spark):
    raw_genres = ["B||A|B|", "Road Movie| a ", "", None]
    assert evaluate(spark, genre_list("x"), raw_genres, "string") == [
        ["B", "A"],
        ["Road Movie", " a "],
        [],
        None,
    ]
    assert evaluate(spark, split_genres("x"), ["A||A|", ""], "string") == [
        ["A", "", "A", ""],
        [""],
    ]


def test_is_valid_rating_never_returns_null(spark):
    ratings = [
        (1, 1, 0.5, 0),
        (1, 1, 5.0, -9),
        (1, 1, 5.5, 0),
        (1, 1, math.nan, 0),
        (1, 1, None, 0),
        (1, 1, 3.0, None),
    ]
    valid_flags = [
        row[0] for row in create_df(spark, ratings).select(is_valid_rating()).collect()
    ]
    assert valid_flags == [True, True, False, False, False, False]


def test_seeded_hash_is_reproducible_outside_spark(spark):
    assert evaluate(spark, seeded_hash(4, "x"), [-12], "bigint") == [
        hashlib.md5(b"4:-12").hexdigest()
    ]


def test_bootstrap_counts_are_poisson(spark):
    counts = (
        spark.range(100_000)
        .select(uniform("id").alias("draw"))
        .select(bootstrap_count("draw").alias("n"))
    )
    moments = counts.selectExpr("avg(n)", "var_pop(n)", "avg(int(n = 0))").first()
    assert tuple(moments) == pytest.approx((1, 1, math.exp(-1)), abs=0.02)
