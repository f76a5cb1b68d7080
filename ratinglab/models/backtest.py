"""Expanding-window backtest of the model stages: each year is predicted from all earlier years.

The test year is a column rather than a separate pass. Counts and sums are aggregated once per period and accumulated
for every later year, so the number of scans does not depend on the number of years. Users are fitted only for the
years in which they have ratings to predict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import clamp
from ratinglab.functions.weeks import DAY, LAST_SECOND_OF_YEAR_9999, nearest_week
from ratinglab.models.additive import DEFAULT_SHRINKAGE, user_effects, with_genres
from ratinglab.models.scoring import (
    HIGHEST_PREDICTION,
    LOWEST_PREDICTION,
    STAGES,
    sum_terms,
)
from ratinglab.operators.joins import enrich, lookup, split_by_hot_keys
from ratinglab.operators.sizing import repartition_by_size, repartition_if_small
from ratinglab.operators.smoothing import TREND_WEEKS, loess
from ratinglab.sources.scratch import (
    materialize,
    materialize_all,
    materialize_and_observe,
)


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """For each UTC year after the first, refit on all earlier valid ratings and evaluate each stage on that year.

    Ratings with an unset or out-of-range timestamp are ignored. Weeks after the last fitted week use its time effect.
    ``rmse_known`` covers only the ``n_known`` ratings whose user and movie both have a fitted effect.
    """
    year = F.expr(
        f"year(date_from_unix_date(int(least(greatest(ts, 0), {LAST_SECOND_OF_YEAR_9999}) div {DAY})))"
    )
    valid_ratings = ratings.where(F.col("ts").between(1, LAST_SECOND_OF_YEAR_9999))
    rows = valid_ratings.select(
        "user_id",
        "movie_id",
        "rating",
        year.alias("year"),
        nearest_week().alias("week"),
    )
    period_sums, (years,) = materialize_and_observe(
        _sums_per_period(rows), F.collect_set("year")
    )
    trends = _fit_trends_by_year(period_sums, sorted(years))
    baselines, trends_by_week, user_years = materialize_all(
        trends.groupBy("test_year").agg(
            F.expr("sum(n) AS n_train"),
            F.expr("sum(n * mean_rating) / sum(n) AS pred_mean"),
            F.expr(
                "max_by(trend, week) - sum(n * mean_rating) / sum(n) AS time_effect"
            ),
        ),
        trends.groupBy("week").agg(_by_test_year("trend").alias("trends")),
        rows.groupBy("user_id")
        .agg(F.collect_set("year").alias("years"))
        .where("size(years) > 1"),
    )
    movie_effects = materialize(
        with_genres(_fit_movie_effects_by_year(rows, trends_by_week, shrinkage), movies)
    )
    users = materialize(
        _fit_user_effects_by_year(
            rows, trends_by_week, movie_effects, user_years, shrinkage
        ).drop("n", "genre_counts")
    )
    test_rows = repartition_if_small(rows, ["user_id"]).where(
        F.col("year") > min(years, default=0)
    )
    test_rows = test_rows.withColumnRenamed("year", "test_year")
    # Extract the test year's movie effect first and join users last, so map columns are not shuffled with the ratings.
    with_movies = enrich(test_rows, (movie_effects, "movie_id")).selectExpr(
        "user_id",
        "test_year",
        "rating",
        "genres AS movie_genres",
        "try_element_at(effects, test_year) AS movie_effect",
    )
    terms = lookup(with_movies, users, ["user_id", "test_year"], probe=test_rows)
    return _compute_metrics(
        sum_terms(lookup(terms, baselines, "test_year", probe=test_rows))
    )


def _sums_per_period(rows: DataFrame, *keys: str) -> DataFrame:
    """Count and sum ratings by ``keys`` and period, where a period is a (year, week) pair."""
    return rows.groupBy(*keys, "year", "week").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
    )


def _by_test_year(value_col: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("test_year", value_col)))


def _fit_trends_by_year(period_sums: DataFrame, years: list[int]) -> DataFrame:
    """For each test_year, return the weekly series of all earlier years with its smoothed ``trend``."""
    train_periods = period_sums.withColumn(
        "test_year", F.explode(F.lit(years).cast("array<int>"))
    ).where("test_year > year")
    weekly = train_periods.groupBy("test_year", "week").agg(
        F.expr("sum(n) AS n"), F.expr("sum(stars) / sum(n) AS mean_rating")
    )
    smoothed = loess(
        materialize(weekly),
        "week",
        "mean_rating",
        "trend",
        neighbours=TREND_WEEKS,
        by=["test_year"],
    )
    return materialize(smoothed)


def _fit_movie_effects_by_year(
    rows: DataFrame, trends_by_week: DataFrame, shrinkage: float
) -> DataFrame:
    """Return each movie's ``effects`` as a map keyed by test year.

    Most movies have about as many periods as ratings, so only hot movies are pre-aggregated before the shuffle.
    """
    non_hot_rows, hot_rows = split_by_hot_keys(rows, "movie_id")
    partial_sums = non_hot_rows.selectExpr(
        "movie_id", "year", "week", "1L AS n", "rating AS stars"
    )
    partial_sums = (
        partial_sums
        if hot_rows is None
        else partial_sums.union(_sums_per_period(hot_rows, "movie_id"))
    )
    return (
        lookup(
            repartition_by_size(partial_sums, "movie_id"),
            trends_by_week,
            "week",
            probe=rows,
        )
        .selectExpr("*", "explode(trends) AS (test_year, trend)")
        .where("test_year > year")
        .groupBy("movie_id", "test_year")
        .agg(F.expr(f"sum(stars - n * trend) / (sum(n) + {shrinkage}D) AS effect"))
        .groupBy("movie_id")
        .agg(_by_test_year("effect").alias("effects"))
    )


def _fit_user_effects_by_year(
    rows: DataFrame,
    trends_by_week: DataFrame,
    movies: DataFrame,
    user_years: DataFrame,
    shrinkage: float,
) -> DataFrame:
    """Fit the ``users`` table per test_year. Ratings are shuffled once, before being exploded by year."""
    residual_sql = (
        "struct(test_year, rating - trends[test_year] - effects[test_year] AS leftover)"
    )
    residuals_by_year_sql = f"transform(filter(years, later -> later > year), test_year -> {residual_sql}) AS leftovers"

    def compute_residuals(ratings: DataFrame) -> DataFrame:
        joined = enrich(
            ratings,
            (trends_by_week, "week"),
            (user_years, "user_id"),
            (movies, "movie_id"),
        )
        return joined.where("year < array_max(years)").selectExpr(
            "user_id", "genres", residuals_by_year_sql
        )

    def fit_effects(residuals: DataFrame) -> DataFrame:
        return user_effects(
            residuals.selectExpr("user_id", "genres", "inline(leftovers)"),
            shrinkage,
            by=["test_year"],
        )

    non_hot_rows, hot_rows = split_by_hot_keys(rows, "user_id")
    users = fit_effects(
        repartition_by_size(
            compute_residuals(repartition_if_small(non_hot_rows, ["user_id"])),
            "user_id",
        )
    )
    return (
        users
        if hot_rows is None
        else users.union(fit_effects(compute_residuals(hot_rows)))
    )


def _compute_metrics(scored: DataFrame) -> DataFrame:
    known_filter = "FILTER (WHERE user_effect IS NOT NULL AND movie_effect IS NOT NULL)"
    mse_by_method = {
        method: f"avg(pow({prediction} - rating, 2))"
        for method, prediction in STAGES.items()
    }
    stages_sql = ", ".join(
        f"struct({step} AS step, '{method}' AS method, sqrt({mse}) AS rmse, sqrt({mse} {known_filter}) AS rmse_known)"
        for step, (method, mse) in enumerate(mse_by_method.items(), start=1)
    )
    return (
        scored.withColumn(
            "pred_genre", clamp(F.col("total"), LOWEST_PREDICTION, HIGHEST_PREDICTION)
        )
        .groupBy("test_year", "n_train")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr(f"count(*) {known_filter} AS n_known"),
            F.expr(f"array({stages_sql}) AS stages"),
        )
        .selectExpr("*", "inline(stages)")
        .select(
            "test_year",
            "step",
            "method",
            "n_train",
            "n_test",
            "n_known",
            "rmse",
            "rmse_known",
        )
    )
