"""Additive rating model in which each term is fitted to the residuals of the preceding terms.

    rating = mean + time(week) + movie effect + user effect + mean of the user's effects for the movie's genres

Fitting takes three passes over the ratings: by week, by movie and by user. The model stores one row per movie and one
row per user, so scoring takes three lookup joins and never fans out by genre.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import SEPARATOR, genre_list, with_genre_mean
from ratinglab.functions.numeric import zero_if_missing
from ratinglab.functions.weeks import nearest_week
from ratinglab.models.in_sample import with_user_terms
from ratinglab.operators.joins import enrich, split_by_hot_keys
from ratinglab.operators.sizing import fits_broadcast, repartition_by_size
from ratinglab.operators.smoothing import TREND_WEEKS, loess, weekly_means
from ratinglab.session import concurrently
from ratinglab.sources.scratch import materialize, materialize_and_observe

# Pseudo-count of zero-residual ratings that shrinks movie and user effects towards 0.
DEFAULT_SHRINKAGE = 5
USER_TERMS = ("n", "user_effect", "genre_effects", "genre_counts")

_COUNT_AND_MEAN_SQL = ("nvl(sum(n), 0)", "sum(n * mean_rating) / sum(n)")


@dataclass(frozen=True)
class Trend:
    """The global mean of ``n`` ratings (null if there are none) and the ``weeks`` table (week, n, time_effect)."""

    mean: float | None
    n: int
    weeks: DataFrame

    @property
    def mean_column(self) -> Column:
        """The global mean as a literal column."""
        return F.lit(self.mean).cast("double")

    def detrend(self, ratings: DataFrame, *lookups: tuple[DataFrame, str]) -> DataFrame:
        """Add ``excess`` (rating minus global mean and time effect) and left-join any ``(table, key)`` lookups."""
        with_week = ratings.withColumn("week", nearest_week())
        joined = enrich(
            with_week, (self.weeks.select("week", "time_effect"), "week"), *lookups
        )
        detrended_rating = (
            F.col("rating") - self.mean_column - zero_if_missing("time_effect")
        )
        return joined.withColumn("excess", detrended_rating).drop("week", "time_effect")


@dataclass(frozen=True)
class RatingModel:
    """A fitted additive rating model.

    ``movies`` has movie_id, n, movie_effect and the ``genres`` array; the effect is null for unrated catalogue
    movies. ``users`` has user_id, n, user_effect and the ``genre_effects`` and ``genre_counts`` maps, whose size is
    bounded by the number of distinct genres. ``training`` is set only for models fitted with ``in_sample``.
    """

    trend: Trend
    shrinkage: float
    movies: DataFrame
    users: DataFrame
    training: Training | None = None


@dataclass(frozen=True)
class Training:
    """The training ``ratings`` of a ``model``, the same rows with their fitted ``terms``, and its ``hot_users``."""

    ratings: DataFrame
    model: RatingModel
    terms: DataFrame
    hot_users: DataFrame | None

    def covers(self, rows: DataFrame, model: RatingModel) -> bool:
        """Return whether ``rows`` and the model's tables are the same objects as in this training run."""
        table_names = ("trend", "movies", "users")
        return rows is self.ratings and all(
            getattr(model, name) is getattr(self.model, name) for name in table_names
        )


def fit_trend(ratings: DataFrame, window_weeks: int = TREND_WEEKS) -> Trend:
    """Fit the global mean and the time effect, using LOESS over equally weighted weekly means."""
    weekly = materialize(weekly_means(ratings))
    return store_trend(
        loess(weekly, "week", "mean_rating", "trend", neighbours=window_weeks)
    )[0]


def store_trend(smoothed: DataFrame) -> tuple[Trend, DataFrame]:
    """Materialize a weekly table with n, mean_rating and smoothed ``trend``; return its ``Trend`` and the table."""
    materialized, (n, mean) = materialize_and_observe(
        smoothed, *map(F.expr, _COUNT_AND_MEAN_SQL)
    )
    time_effect = F.col("trend") - F.lit(mean).cast("double")
    return (
        Trend(
            mean, n, materialized.select("week", "n", time_effect.alias("time_effect"))
        ),
        materialized,
    )


def fit_model(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    shrinkage: float = DEFAULT_SHRINKAGE,
    trend: Trend | None = None,
    in_sample: bool = False,
) -> RatingModel:
    """Fit the model to valid ratings, reusing ``trend`` if given. Genre effects require a catalogue.

    Set ``in_sample`` if you need the training residuals. User effects are then fitted in the same pass that computes
    the residuals; call ``store_training`` if the model will be read more than once.
    """

    def fit_trend_and_movies() -> tuple[Trend, DataFrame]:
        fitted_trend = trend or fit_trend(ratings)
        return fitted_trend, materialize(
            with_genres(fit_movie_effects(ratings, fitted_trend, shrinkage), catalogue)
        )

    (trend, movies), hot_key_split = concurrently(
        ratings.sparkSession,
        fit_trend_and_movies,
        lambda: split_by_hot_keys(ratings, "user_id"),
    )
    if in_sample:
        return fit_users_in_sample(ratings, *hot_key_split, trend, movies, shrinkage)
    return fit_users(*hot_key_split, trend, movies, shrinkage)


def fit_users(
    non_hot_rows: DataFrame,
    hot_rows: DataFrame | None,
    trend: Trend,
    movies: DataFrame,
    shrinkage: float,
) -> RatingModel:
    """Fit non-hot and hot users and return the full model, given a fitted trend and materialized ``movies``."""
    compute_residuals = partial(_compute_residuals, trend, movies)
    # Shuffle non-hot users' ratings once, with as few columns as possible, and explode by genre only afterwards.
    # Hot users' ratings are partially aggregated in their existing partitions to avoid skew.
    if fits_broadcast(movies):
        users = user_effects(
            compute_residuals(repartition_by_size(non_hot_rows, "user_id")), shrinkage
        )
    else:
        users = user_effects(
            repartition_by_size(compute_residuals(non_hot_rows), "user_id"), shrinkage
        )
    if hot_rows is not None:
        users = users.union(user_effects(compute_residuals(hot_rows), shrinkage))
    return RatingModel(trend, shrinkage, movies, materialize(users))


def fit_users_in_sample(
    ratings: DataFrame,
    non_hot_rows: DataFrame,
    hot_rows: DataFrame | None,
    trend: Trend,
    movies: DataFrame,
    shrinkage: float,
) -> RatingModel:
    """Like ``fit_users``, but add the model terms to a non-hot user's ratings in the task that fits that user."""
    # A delimited genre string is smaller to shuffle than an array.
    genre_text_sql = f"nullif(array_join(genres, '{SEPARATOR}'), '') AS genre_text"
    lookups = (trend.weeks.drop("n"), "week"), (
        movies.selectExpr("movie_id", "movie_effect", genre_text_sql),
        "movie_id",
    )

    def join_lookups(rows: DataFrame, broadcastable: bool) -> DataFrame:
        selected = (
            (table, key)
            for table, key in lookups
            if fits_broadcast(table) == broadcastable
        )
        return enrich(rows.withColumn("week", nearest_week()), *selected).drop("week")

    partitioned = join_lookups(
        repartition_by_size(join_lookups(non_hot_rows, broadcastable=False), "user_id"),
        broadcastable=True,
    )
    residual = (
        F.col("rating")
        - trend.mean_column
        - zero_if_missing("time_effect")
        - F.col("movie_effect")
    )
    terms = with_user_terms(partitioned.withColumn("leftover", residual), shrinkage)
    hot_users = (
        None
        if hot_rows is None
        else materialize(
            user_effects(_compute_residuals(trend, movies, hot_rows), shrinkage)
        )
    )
    if hot_rows is not None:
        hot_terms = with_genre_mean(
            join_terms(hot_rows, RatingModel(trend, shrinkage, movies, hot_users))
        )
        hot_terms = hot_terms.select(
            *hot_rows.columns,
            "time_effect",
            "movie_effect",
            "user_effect",
            "genre_mean",
        )
        terms = terms.unionByName(hot_terms, allowMissingColumns=True)
    model = RatingModel(trend, shrinkage, movies, build_users_table(terms, hot_users))
    return replace(model, training=Training(ratings, model, terms, hot_users))


def store_training(model: RatingModel) -> RatingModel:
    """Run the final pass of an ``in_sample`` fit, materializing its user effects and per-rating terms."""
    terms = materialize(model.training.terms, compression="zstd")
    materialized_model = replace(
        model, users=build_users_table(terms, model.training.hot_users), training=None
    )
    return replace(
        materialized_model,
        training=replace(model.training, model=materialized_model, terms=terms),
    )


def build_users_table(terms: DataFrame, hot_users: DataFrame | None) -> DataFrame:
    """Build the ``users`` table from the training ratings' ``USER_TERMS`` and the separately fitted hot users."""
    users = terms.where("n IS NOT NULL").select("user_id", *USER_TERMS)
    return users if hot_users is None else users.union(hot_users)


def join_terms(rows: DataFrame, model: RatingModel) -> DataFrame:
    """Left-join the model terms for each row's ``week``, movie and user."""
    return enrich(
        rows.withColumn("week", nearest_week()),
        (model.trend.weeks.drop("n"), "week"),
        (
            model.movies.selectExpr(
                "movie_id", "movie_effect", "nvl(genres, array()) AS movie_genres"
            ),
            "movie_id",
        ),
        (model.users.drop("n"), "user_id"),
    )


def fit_movie_effects(
    ratings: DataFrame, trend: Trend, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return ``n`` and ``movie_effect``, the regularized mean detrended rating, for each rated movie."""
    effect = F.expr(f"sum(excess) / (count(*) + {shrinkage}D) AS movie_effect")
    return (
        trend.detrend(ratings).groupBy("movie_id").agg(F.expr("count(*) AS n"), effect)
    )


def with_genres(movie_effects: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    """Add the ``genres`` array, using a full outer join to include movies that appear only in the catalogue."""
    if catalogue is None:
        return movie_effects.withColumn("genres", F.lit(None).cast("array<string>"))
    return movie_effects.join(
        catalogue.select("movie_id", genre_list().alias("genres")), "movie_id", "full"
    )


def user_effects(
    residuals: DataFrame, shrinkage: float, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-rating residuals (``leftover``) and genres into a ``users`` table, optionally per ``by`` group.

    A genre effect is the user's mean residual in that genre minus the user effect, so one pass computes both: each
    rating is summed once per genre and once under a null genre, which holds the user's overall total.
    """
    overall_filter = "FILTER (WHERE genre IS NULL)"
    return (
        residuals.selectExpr(
            "*", "explode(concat(nvl(genres, array()), array(NULL))) AS genre"
        )
        .groupBy("user_id", *by, "genre")
        .agg(F.expr("count(*) AS n"), F.expr("sum(leftover) AS leftover"))
        .groupBy("user_id", *by)
        .agg(
            F.expr(f"sum(n) {overall_filter} AS n"),
            F.expr(
                f"sum(leftover / (n + {shrinkage}D)) {overall_filter} AS user_effect"
            ),
            F.expr(
                "collect_list(struct(genre, n, leftover / n AS mean)) FILTER (WHERE genre IS NOT NULL) AS tastes"
            ),
        )
        .selectExpr(
            "user_id",
            *by,
            "n",
            "user_effect",
            "map_from_arrays(tastes.genre, transform(tastes.mean, mean -> mean - user_effect)) AS genre_effects",
            "map_from_arrays(tastes.genre, tastes.n) AS genre_counts",
        )
    )


def _compute_residuals(trend: Trend, movies: DataFrame, rows: DataFrame) -> DataFrame:
    joined = trend.detrend(rows, (movies.drop("n"), "movie_id"))
    return joined.selectExpr("user_id", "excess - movie_effect AS leftover", "genres")
