"""Error curves over a grid of regularisation strengths.

Each strength is evaluated as a column in the same pass, so the whole grid search needs only the shuffles of one fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import known_effects_sql
from ratinglab.functions.weeks import nearest_week
from ratinglab.models.additive import (
    DEFAULT_SHRINKAGE,
    RatingModel,
    Trend,
    fit_users,
    fit_users_in_sample,
    store_training,
    store_trend,
    with_genres,
)
from ratinglab.models.evaluation import compare_predictors
from ratinglab.models.scoring import HIGHEST_PREDICTION, LOWEST_PREDICTION, attach_terms
from ratinglab.operators.joins import enrich, hot_key_threshold
from ratinglab.operators.sizing import repartition_by_size
from ratinglab.operators.smoothing import smooth_weeks
from ratinglab.operators.splitting import stratified_split, stratum_edges
from ratinglab.session import concurrently, create_local_table
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import materialize, materialize_and_observe

SHRINKAGE_GRID = tuple(range(21))
GENRE_SHRINKAGE_GRID = tuple(range(0, 31, 5))
# Test fraction and seed of the inner split used to tune the shrinkage.
TUNING_SHARE = 0.2
TUNING_SEED = 2


@dataclass(frozen=True)
class TuningResult:
    """The error ``curve`` (lam, n_test, rmse, is_best), the ``best`` strength, and intermediate results for a refit.

    These are the ``trend`` and its ``weeks`` table, each movie's ``n`` and summed ``excess``, and the hot user ids.
    """

    curve: DataFrame
    best: float
    ratings: DataFrame
    trend: Trend
    weeks: DataFrame
    movie_sums: DataFrame
    hot_users: list[int]

    def refit(
        self, catalogue: DataFrame | None = None, in_sample: bool = False
    ) -> RatingModel:
        """Refit the model on all ratings with the best strength, in one additional pass.

        With ``in_sample``, that pass also stores each rating's terms, so computing residuals needs no join.
        """
        effects = self.movie_sums.selectExpr(
            "movie_id", "n", f"excess / (n + {self.best}D) AS movie_effect"
        )
        movies = materialize(with_genres(effects, catalogue))
        is_hot = F.col("user_id").isin(self.hot_users)
        hot_ratings = self.ratings.where(is_hot) if self.hot_users else None
        fit_args = (
            self.ratings.where(~is_hot),
            hot_ratings,
            self.trend,
            movies,
            self.best,
        )
        return (
            store_training(fit_users_in_sample(self.ratings, *fit_args))
            if in_sample
            else fit_users(*fit_args)
        )


def tune_shrinkage(
    ratings: DataFrame,
    grid: Sequence[float] = SHRINKAGE_GRID,
    test_fraction: float = TUNING_SHARE,
    seed: int = TUNING_SEED,
) -> TuningResult:
    """Fit movie and user effects for each strength on an inner split of valid ratings, and score its test rows.

    Test rows are the holdout rows whose user and movie both appear in the training set. The trend is fitted on all
    ratings, which causes slight data leakage that is the same for every strength.
    """
    spark = ratings.sparkSession
    by_week, by_rating = _compute_marginals(ratings)
    (trend, weeks), split = concurrently(
        spark,
        lambda: store_trend(smooth_weeks(by_week)),
        lambda: stratified_split(
            ratings, test_fraction, seed, stratum_edges(by_rating, weight="n")
        ),
    )
    train, holdout = (
        trend.detrend(split.where(condition)).select(*PAIR_KEYS, "excess")
        for condition in ("NOT drawn", "drawn")
    )
    users, movies, hot_users = _sums_per_key(
        train, hot_key_threshold(spark, trend.n * (1 - test_fraction))
    )
    enriched = enrich(
        holdout,
        (users, "user_id"),
        (movies.selectExpr("movie_id", "n AS movie_n"), "movie_id"),
    )
    holdout = materialize(
        enriched.selectExpr(*holdout.columns, "n + movie_n IS NOT NULL AS is_test"),
        compression="zstd",
    )
    movies = materialize(
        movies.withColumn("is_test", F.lit(False))
        .unionByName(holdout.drop("user_id").withColumn("n", F.lit(1)))
        .groupBy("movie_id")
        .agg(
            *(
                F.expr(sum_sql)
                for name in ("n", "excess")
                for sum_sql in _total_and_train_sums_sql(name)
            )
        )
    )
    rows = train.withColumn("is_test", F.lit(False)).union(holdout)
    with_movie_sums = enrich(rows, (movies.drop("n", "excess"), "movie_id"))
    n_test, errors = _compute_test_rmse(with_movie_sums, hot_users, grid)
    best = select_best_shrinkage(grid, errors)
    points = [
        (lam, n_test, error, n_test > 0 and lam == best)
        for lam, error in zip(grid, errors)
    ]
    lam_type = "int" if all(isinstance(lam, int) for lam in grid) else "double"
    curve = create_local_table(
        spark, points, f"lam {lam_type}, n_test bigint, rmse double, is_best boolean"
    )
    return TuningResult(curve, best, ratings, trend, weeks, movies, hot_users)


def select_best_shrinkage(
    grid: Sequence[float], errors: Sequence[float | None]
) -> float:
    """Return the smallest strength with the lowest error (to 9 decimals), or the default if all errors are None."""
    scored = [
        (round(error, 9), lam) for lam, error in zip(grid, errors) if error is not None
    ]
    return min(scored)[1] if scored else DEFAULT_SHRINKAGE


def genre_shrinkage_curve(
    holdout: DataFrame, model: RatingModel, grid: Sequence[float] = GENRE_SHRINKAGE_GRID
) -> DataFrame:
    """Return (lam, n, rmse) on the holdout, scaling each genre effect fitted on n ratings by n / (n + lam)."""

    def build_prediction_sql(lam: float) -> str:
        shrunk = f"zip_with(known_effects, known_counts, (effect, n) -> effect * n / (n + {lam}D))"
        mean = f"try_divide(aggregate({shrunk}, 0D, (total, effect) -> total + effect), array_size(known_effects))"
        clamped = f"greatest(least(pred_bias + nvl({mean}, 0), {HIGHEST_PREDICTION}D), {LOWEST_PREDICTION}D)"
        return f"if(pred_bias IS NULL, NULL, {clamped})"

    scored = attach_terms(holdout, model).selectExpr(
        "*", f"{known_effects_sql('genre_counts')} AS known_counts"
    )
    return compare_predictors(
        scored, [build_prediction_sql(lam) for lam in grid], grid, "lam"
    ).drop("step")


def _compute_marginals(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the weekly means and the count ``n`` of each rating value in a single scan."""
    keyed = ratings.select(
        nearest_week().alias("week"), F.col("rating").alias("value"), "rating"
    )
    aggs = (F.expr("count(*) AS n"), F.expr("avg(rating) AS mean_rating"))
    marginals = materialize(
        keyed.groupingSets([["week"], ["value"]], "week", "value").agg(*aggs)
    )
    return marginals.where("value IS NULL").drop("value"), marginals.selectExpr(
        "value AS rating", "n"
    )


def _sums_per_key(
    rows: DataFrame, hot_threshold: float
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Compute (user_id, n), (movie_id, n, excess) and the few users with over ``hot_threshold`` rows in one scan."""
    keyed = rows.selectExpr(
        "stack(2, 'user', user_id, 0D, 'movie', movie_id, excess) AS (side, id, excess)"
    )
    sums = keyed.groupBy("side", "id").agg(
        F.expr("count(*) AS n"), F.expr("sum(excess) AS excess")
    )
    hot_users_agg = F.collect_list(
        F.when((F.col("side") == "user") & (F.col("n") > hot_threshold), F.col("id"))
    )
    sums, (hot_users,) = materialize_and_observe(
        sums, hot_users_agg, partition_by=["side"]
    )
    users, movies = (sums.where(F.col("side") == side) for side in ("user", "movie"))
    return (
        users.selectExpr("id AS user_id", "n"),
        movies.selectExpr("id AS movie_id", "n", "excess"),
        list(hot_users),
    )


def _total_and_train_sums_sql(name: str) -> tuple[str, str]:
    return (
        f"sum({name}) AS {name}",
        f"sum({name}) FILTER (WHERE NOT is_test) AS fitted_{name}",
    )


def _compute_test_rmse(
    rows: DataFrame, hot_users: list[int], grid: Sequence[float]
) -> tuple[int, list[float | None]]:
    """Return the number of test rows and their RMSE for each strength.

    A user's effect and squared test errors can both be derived from sums of the residuals after movie effects, so
    training and test rows share one aggregation and user effects are never materialized. Hot users are salted to
    avoid skew, and only their per-user sums are shuffled again.
    """
    residual_exprs = (
        f"excess - fitted_excess / (fitted_n + {lam}D) AS left_{i}"
        for i, lam in enumerate(grid)
    )
    terms, errors = {"n_test": "tested", "n": "1 - tested"}, []
    for i, lam in enumerate(grid):
        terms |= {
            f"fit_{i}": f"(1 - tested) * left_{i}",
            f"test_{i}": f"tested * left_{i}",
        }
        terms[f"squares_{i}"] = f"tested * left_{i} * left_{i}"
        effect = f"try_divide(fit_{i}, n + {lam}D)"
        errors.append(f"squares_{i} + {effect} * (n_test * {effect} - 2 * test_{i})")
    is_hot = F.col("user_id").isin(hot_users)
    # A constant key would stop Spark from recognising the partitioning, and every user's sums would be shuffled.
    keys = ["user_id", "part"] if hot_users else ["user_id"]
    partial_sums = (
        repartition_by_size(
            rows.drop("movie_id").withColumn(
                "part", F.when(is_hot, F.spark_partition_id())
            ),
            *keys,
        )
        .selectExpr(*keys, "double(is_test) AS tested", *residual_exprs)
        .groupBy(*keys)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
    )
    error_aggs = (
        F.expr(f"sum({error}) AS error_{i}") for i, error in enumerate(errors)
    )
    term_aggs = (F.expr(f"sum({name}) AS {name}") for name in terms)
    users = partial_sums.groupBy(
        F.when(is_hot, F.col("user_id")).alias("hot_user")
    ).agg(*term_aggs, *error_aggs)
    totals = (
        f"sum(nvl2(hot_user, {error}, error_{i}))" for i, error in enumerate(errors)
    )
    rmses = (f"sqrt(try_divide(abs({total}), sum(n_test)))" for total in totals)
    n_test, *rmses = users.selectExpr("bigint(nvl(sum(n_test), 0))", *rmses).first()
    return n_test, rmses
