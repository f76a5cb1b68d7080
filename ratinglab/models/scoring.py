"""Predictions of the additive model for any table with user_id, movie_id and ts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import with_genre_mean
from ratinglab.functions.numeric import clamp, round_for_ranking
from ratinglab.models.additive import (
    USER_TERMS,
    RatingModel,
    join_terms,
    build_users_table,
)
from ratinglab.operators.sizing import build_slice_filters, repartition_if_small
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import (
    transfer_ownership,
    materialize,
    union_materialized,
)

# Final predictions are clamped to these bounds.
LOWEST_PREDICTION = 1.0
HIGHEST_PREDICTION = 5.0

# Cumulative model stages, mapping each method to its prediction column.
STAGES = {
    "mean": "pred_mean",
    "time": "pred_time",
    "movie_user": "pred_bias",
    "user_genre": "pred_genre",
}


def attach_terms(
    rows: DataFrame, model: RatingModel, strict: bool = False
) -> DataFrame:
    """Add every term of each row's prediction; Spark prunes any unused columns.

    ``time_effect``, ``movie_effect`` and ``user_effect`` are null when unknown. ``known_effects`` lists the user's
    effects for the movie's genres and ``genre_mean`` is their mean, 0 if there are none. In the sums ``pred_mean``,
    ``pred_time``, ``pred_bias`` and ``total``, an unknown effect counts as 0, or makes the sum null if ``strict``.
    """
    joined = join_terms(repartition_if_small(rows), model)
    return sum_terms(joined.withColumn("pred_mean", model.trend.mean_column), strict)


def attach_effects(rows: DataFrame, model: RatingModel) -> DataFrame:
    """Add only the movie_effect, user_effect, pred_bias and total columns of ``attach_terms``.

    No join is needed if the model was fitted ``in_sample`` on these rows.
    """
    terms = (
        _fitted_terms(model)
        if _is_in_sample(rows, model)
        else attach_terms(rows, model)
    )
    return terms.select(
        *rows.columns, "movie_effect", "user_effect", "pred_bias", "total"
    )


def sum_terms(terms: DataFrame, strict: bool = False) -> DataFrame:
    """Add the genre mean and stage predictions to rows that have ``pred_mean``, the effects and movie_genres."""
    return _with_stage_predictions(with_genre_mean(terms), strict)


def predict_stages(
    rows: DataFrame, model: RatingModel, strict: bool = False
) -> DataFrame:
    """Add ``week`` and each model stage's prediction; only the last, ``pred_genre``, is clamped."""
    clamped = clamp(F.col("total"), LOWEST_PREDICTION, HIGHEST_PREDICTION)
    scored = attach_terms(rows, model, strict).withColumn("pred_genre", clamped)
    return scored.select(*rows.columns, "week", *STAGES.values())


def predict(rows: DataFrame, model: RatingModel) -> DataFrame:
    """Add the final ``prediction``, a ``known_*`` flag per effect, and ``n_genres_known``. Any input may be null."""
    return attach_terms(rows, model).select(
        *rows.columns,
        clamp(F.col("total"), LOWEST_PREDICTION, HIGHEST_PREDICTION).alias(
            "prediction"
        ),
        F.expr("time_effect IS NOT NULL AS known_week"),
        F.expr("movie_effect IS NOT NULL AS known_movie"),
        F.expr("user_effect IS NOT NULL AS known_user"),
        F.expr("nvl(array_size(known_effects), 0) AS n_genres_known"),
    )


def residuals(ratings: DataFrame, model: RatingModel) -> DataFrame:
    """Add ``prediction``, capped but not floored, and prediction minus rating before and after the genre effects.

    ``bias_residual`` and ``residual`` are rounded to 9 decimals so that downstream rankings are reproducible.
    """
    return _select_residuals(attach_effects(ratings, model), *ratings.columns)


def store_residuals(model: RatingModel) -> tuple[DataFrame, RatingModel]:
    """Run the final pass of an ``in_sample`` fit and return (user_id, movie_id, residual) rows and the model.

    Writes less than ``store_training`` because it does not keep each rating's individual terms.
    """
    errors = _select_residuals(_fitted_terms(model), *PAIR_KEYS, *USER_TERMS).select(
        *PAIR_KEYS, *USER_TERMS, "residual"
    )
    stored = materialize(errors, compression="zstd")
    return stored.drop(*USER_TERMS), replace(
        model, users=build_users_table(stored, model.training.hot_users), training=None
    )


def pair_residuals(
    ratings: DataFrame, model: RatingModel, name: str = "residual"
) -> DataFrame:
    """Average one column of ``residuals`` per (user, movie) pair and materialize the result.

    If the model was fitted ``in_sample`` on these ratings, only potentially duplicated pairs are shuffled.
    Otherwise the ratings are joined to the model one slice of users at a time.
    """

    def average_by_pair(rows: DataFrame) -> DataFrame:
        return materialize(
            rows.groupBy(*PAIR_KEYS).agg(F.avg(name).alias(name)), compression="zstd"
        )

    def process_user_slice(user_filter: Column) -> DataFrame:
        return average_by_pair(
            residuals(
                ratings.where(user_filter),
                replace(model, users=model.users.where(user_filter)),
            )
        )

    if not _is_in_sample(ratings, model):
        return union_materialized(
            map(process_user_slice, build_slice_filters(ratings, "user_id"))
        )
    columns = [*PAIR_KEYS, "is_sole"]
    scored = materialize(
        _select_residuals(_fitted_terms(model), *columns).select(*columns, name),
        compression="zstd",
    )
    duplicate_means = average_by_pair(scored.where("is_sole IS NOT TRUE"))
    return transfer_ownership(
        scored.where("is_sole").drop("is_sole").union(duplicate_means),
        scored,
        duplicate_means,
    )


def explain(rows: DataFrame, model: RatingModel, key: str) -> DataFrame:
    """Decompose each prediction into (``key``, term, genre, effect) rows, down to genres; ``total`` is unclamped."""
    terms = {
        "mean": "pred_mean",
        "time": "nvl(time_effect, 0)",
        "movie": "nvl(movie_effect, 0)",
        "user": "nvl(user_effect, 0)",
        "genre_mean": "genre_mean",
        "total": "total",
    }
    terms_sql = ", ".join(
        f"struct('{term}' AS term, '' AS genre, {effect} AS effect)"
        for term, effect in terms.items()
    )
    genre_terms_sql = """filter(
        transform(nvl(movie_genres, array()), label ->
            struct('user_genre' AS term, label AS genre, try_element_at(genre_effects, label) AS effect)),
        entry -> entry.effect IS NOT NULL)"""
    return attach_terms(rows, model).selectExpr(
        key, f"inline(concat(array({terms_sql}), {genre_terms_sql}))"
    )


def _is_in_sample(rows: DataFrame, model: RatingModel) -> bool:
    return model.training is not None and model.training.covers(rows, model)


def _fitted_terms(model: RatingModel) -> DataFrame:
    return _with_stage_predictions(
        model.training.terms.withColumn("pred_mean", model.trend.mean_column)
    )


def _select_residuals(terms: DataFrame, *columns: str) -> DataFrame:
    return terms.withColumn(
        "prediction", clamp(F.col("total"), high=HIGHEST_PREDICTION)
    ).select(
        *columns,
        "prediction",
        round_for_ranking(F.expr("pred_bias - rating")).alias("bias_residual"),
        round_for_ranking(F.expr("prediction - rating")).alias("residual"),
    )


def _with_stage_predictions(terms: DataFrame, strict: bool = False) -> DataFrame:
    time, movie, user = (
        f"{term}_effect" if strict else f"nvl({term}_effect, 0)"
        for term in ("time", "movie", "user")
    )
    return (
        terms.selectExpr("*", f"pred_mean + {time} AS pred_time")
        .selectExpr("*", f"pred_time + {movie} + {user} AS pred_bias")
        .selectExpr("*", "pred_bias + genre_mean AS total")
    )
