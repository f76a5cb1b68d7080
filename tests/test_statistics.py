from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.operators import local_fits, smoothing
from ratinglab.operators.distributions import box_stats, histogram, summarize
from ratinglab.operators.profile import approximate_distinct_counts
from ratinglab.operators.ranking import (
    greatest_per_key,
    with_row_numbers,
    with_running_totals,
    top_rows_per_group,
)
from ratinglab.operators.smoothing import interpolate_gaps, loess
from tests.support import create_df, physical_plan, rows, setting


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small tables span several partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_running_totals_continue_across_range_partitions(spark, many_ranges):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 1 WHEN id % 2 = 0 THEN id % 7 END AS g"
    )
    result = (
        with_running_totals(df, [F.desc("id")], F.col("id") + 1, by=["g"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    weights = (result.id + 1).groupby(result.g.fillna(-1))
    assert len(result) == 3000
    assert (result.running == weights.cumsum()).all() and (
        result.total == weights.transform("sum")
    ).all()


def test_rows_are_numbered_without_gaps(spark, many_ranges):
    numbered_df = with_row_numbers(spark.range(0, 5000, 5), [F.desc("id")])
    assert rows(numbered_df) == [(5 * i, 1000 - i) for i in range(1000)]
    assert len(numbered_df.inputFiles()) == 8


def test_top_rows_per_group_applies_limit_before_shuffle(spark):
    top_df = top_rows_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS g"), ["g"], [F.desc("id")], 2
    )
    assert "Partial" in physical_plan(top_df)
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_greatest_per_key_preserves_other_columns(spark):
    df = create_df(
        spark, [(1, 1, "z"), (1, 2, None), (2, 0, "a")], "k int, version int, v string"
    )
    assert rows(greatest_per_key(df, ["k"], ["version"], count="n")) == [
        (1, 2, None, 2),
        (2, 0, "a", 1),
    ]


def test_quartiles_are_interpolated_and_fences_inclusive(spark):
    groups = {
        "four": [1, 2, 3, 5],
        "one": [7, None],
        "fence": [-2, 1, 2, 3, 6.5],
        None: [1, 3],
    }
    df = create_df(
        spark,
        [(g, v and float(v)) for g, values in groups.items() for v in values],
        "g string, v double",
    )
    assert rows(box_stats(df, "v", ["g"])) == [
        (None, 2, 1.5, 2.0, 2.5, 1.0, 3.0, 0),
        ("fence", 5, 1.0, 2.0, 3.0, -2.0, 3.0, 1),
        ("four", 4, 1.75, 2.5, 3.5, 1.0, 5.0, 0),
        ("one", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]


def test_statistics_are_exact_with_skewed_groups_and_values(spark, many_ranges):
    values = np.concatenate(
        [np.random.default_rng(1).standard_t(3, 6001), np.full(3000, 0.9)]
    )
    groups = np.where(np.arange(len(values)) % 10 == 0, 1, 0)
    df = spark.createDataFrame(pa.table({"g": groups, "v": values}))
    for box, summary in zip(
        rows(box_stats(df, "v", ["g"])), rows(summarize(df, "v", ["g"])), strict=True
    ):
        group_values = values[groups == box[0]]
        q1, median, q3 = np.quantile(group_values, [0.25, 0.5, 0.75])
        inliers = group_values[
            (group_values >= q1 - 1.5 * (q3 - q1))
            & (group_values <= q3 + 1.5 * (q3 - q1))
        ]
        assert box[1:] == pytest.approx(
            (
                len(group_values),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(group_values) - len(inliers),
            )
        )
        assert summary[1:] == pytest.approx(
            (len(group_values), group_values.mean(), median, group_values.std(ddof=1))
        )


def test_approximate_distinct_counts_ignore_duplicates_and_order(spark, many_ranges):
    ratings = spark.range(120_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id % 2000) AS movie_id"
    )
    movies = spark.range(2000).selectExpr(
        "id AS movie_id", "if(id % 2 = 0, 'even', 'odd') AS genres"
    )
    duplicated_df = ratings.union(ratings.where("user_id % 7 = 0")).repartition(5)
    counts, counts_with_duplicates = (
        rows(approximate_distinct_counts(df, movies), "genre", "approx_users")
        for df in (ratings, duplicated_df)
    )
    assert counts == counts_with_duplicates
    assert dict(counts) == pytest.approx(
        {"": 120_000, "even": 80_000, "odd": 40_000}, rel=0.03
    )


def test_histogram_edges_and_empty_bins(spark):
    values = [("a", v) for v in (0.0, 1 - 1e-10, 1 - 1e-8, 4.0, None)] + [
        ("same", 2.0)
    ] * 2
    df = create_df(spark, values, "g string, v double")
    assert [n for *_, n in rows(histogram(df, "v", ["g"], bins=4))] == [
        2,
        1,
        0,
        1,
        2,
        0,
        0,
        0,
    ]
    shared_bins = rows(
        histogram(df, "v", ["g"], bins=4, shared_range=True)
        .where("g = 'same'")
        .drop("g")
    )
    assert shared_bins == [
        (1, 0.0, 1.0, 0),
        (2, 1.0, 2.0, 0),
        (3, 2.0, 3.0, 2),
        (4, 3.0, 4.0, 0),
    ]


def fit_local_polynomial(
    x: np.ndarray, y: np.ndarray, index: int, neighbours: int, degree: int
) -> float:
    distances = np.abs(x - x[index])
    bandwidth = (
        np.sort(distances)[neighbours - 1]
        if neighbours <= len(x)
        else distances.max() * neighbours / len(x)
    )
    in_window = distances < bandwidth
    if in_window.sum() <= degree:
        return y[index]
    weights = (1 - (distances[in_window] / bandwidth) ** 3) ** 3
    return np.polyfit(
        (x[in_window] - x[index]) / bandwidth, y[in_window], degree, w=np.sqrt(weights)
    )[-1]


@pytest.mark.parametrize("tiled", [False, True])
@pytest.mark.parametrize(
    ("neighbours", "span", "degree"), [(12, None, 1), (260, None, 1), (None, 0.75, 2)]
)
def test_loess_matches_weighted_least_squares_per_series(
    spark, monkeypatch, tiled, neighbours, span, degree
):
    if tiled:
        monkeypatch.setattr(smoothing, "_UNTILED_BYTES", 0)
        monkeypatch.setattr(smoothing, "_POINTS_PER_TILE", 40)
    rng = np.random.default_rng(2)
    series = {
        n: (np.sort(rng.choice(400, n, replace=False)), rng.normal(size=n))
        for n in (1, 2, 3, 5, 12, 300)
    }
    series[300][0][0] = -2000
    points = create_df(
        spark,
        [(n, int(x), y) for n in series for x, y in zip(*series[n])],
        "g int, x bigint, y double",
    )
    fitted = rows(
        loess(
            points,
            "x",
            "y",
            "fit",
            neighbours=neighbours,
            span=span,
            degree=degree,
            by=["g"],
        )
    )
    neighbour_counts = {n: neighbours or max(1, int(span * n)) for n in series}
    expected = [
        fit_local_polynomial(*series[n], i, neighbour_counts[n], degree)
        for n in series
        for i in range(n)
    ]
    assert [row[-1] for row in fitted] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("neighbours", "degree"), [(5, 1), (260, 1), (260, 2), (75_000, 2)]
)
def test_sliding_sums_are_accurate_and_scale_linearly_on_long_irregular_series(
    monkeypatch, neighbours, degree
):
    rng = np.random.default_rng(5)
    x = np.unique(
        np.concatenate(
            [
                np.arange(70_000),
                rng.integers(70_000, 400_000, 30_000),
                [-(10**7), 10**9],
            ]
        )
    )
    x, y = 604_800.0 * x + 1.5e9, 3.5 + np.sin(x / 500) + rng.normal(size=len(x))
    vander_sizes = []
    vander = np.vander
    all_indices = np.arange(len(x))
    monkeypatch.setattr(
        np,
        "vander",
        lambda u, *args, **kwargs: vander_sizes.append(len(u))
        or vander(u, *args, **kwargs),
    )
    bandwidths = local_fits.compute_bandwidths(x, all_indices, neighbours, len(x))
    fitted = local_fits.fit_local_polynomials(x, y, all_indices, bandwidths, degree)
    assert sum(vander_sizes) < 40 * len(x)
    sample_indices = [
        1,
        2,
        69_999,
        70_002,
        len(x) - 2,
        *rng.integers(1, len(x) - 1, 40),
    ]
    assert fitted[sample_indices] == pytest.approx(
        [fit_local_polynomial(x, y, i, neighbours, degree) for i in sample_indices],
        abs=1e-9,
    )


def test_interpolate_gaps_fills_interior_linearly_and_edges_with_nearest_value(spark):
    known_points = create_df(
        spark, [(10, 1.0), (50, 3.0), (70, 0.0)], "x bigint, y double"
    )
    query_points = create_df(
        spark, [(0,), (10,), (20,), (20,), (99,), (None,)], "x bigint"
    )
    expected = [
        (0, 1.0, "carried"),
        (10, 1.0, "fitted"),
        (20, 1.5, "interpolated"),
        (99, 0.0, "carried"),
    ]
    assert rows(interpolate_gaps(known_points, query_points, "x", "y")) == expected
    assert set(
        rows(
            interpolate_gaps(known_points.limit(0), query_points, "x", "y"),
            "y",
            "source",
        )
    ) == {(0.0, "carried")}
