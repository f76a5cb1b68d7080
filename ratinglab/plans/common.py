"""Setup steps shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.models import low_rank
from ratinglab.models.additive import RatingModel, fit_model, store_training
from ratinglab.models.scoring import pair_residuals, predict_stages, residuals
from ratinglab.models.storage import load_model, save_model
from ratinglab.operators.joins import lookup, prefilter_by_keys
from ratinglab.sources.archives import export_archives
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import materialize, new_folder
from ratinglab.sources.tables import (
    read_feed,
    read_holdout,
    read_movies,
    read_table,
    read_train,
)
from ratinglab.sources.versions import latest_version, list_versions


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new output directory."""
    return out_dir or new_folder(spark, "output")


def fit_training_model(spark: SparkSession, data_dir: str) -> RatingModel:
    """Fit the additive model to the training ratings."""
    return fit_model(read_train(spark, data_dir), read_movies(spark, data_dir))


def train_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RatingModel]:
    """Return the training ratings and the fitted additive model, with its per-rating terms materialized."""
    ratings = read_train(spark, data_dir)
    return ratings, store_training(
        fit_model(ratings, read_movies(spark, data_dir), in_sample=True)
    )


def load_or_fit_model(
    spark: SparkSession, data_dir: str, model_dir: str, genres: bool = True
) -> RatingModel:
    """Load the latest model from ``model_dir``. If none exists, fit one to the training ratings and save it first."""
    if not list_versions(spark, model_dir):
        movies = read_movies(spark, data_dir) if genres else None
        save_model(fit_model(read_train(spark, data_dir), movies), model_dir)
    return load_model(spark, model_dir)


def folder_for_model(spark: SparkSession, out_dir: str, name: str) -> str:
    """Return the directory for residual analysis tables, scoped to the latest model version under ``out_dir``."""
    return f"{out_dir}/{name}/model-{latest_version(spark, f'{out_dir}/model').number}"


def feed_user_residual_cells(
    spark: SparkSession, data_dir: str, model: RatingModel
) -> DataFrame:
    """Compute all residual cells for users in the feed, from both their training ratings and their feed ratings."""
    errors = predict_stages(read_feed(spark, data_dir), model).selectExpr(
        *PAIR_KEYS, "pred_genre - rating AS residual"
    )
    feed_residuals = materialize(errors)
    train = read_train(spark, data_dir)
    users = materialize(feed_residuals.select("user_id").distinct())
    history_df = materialize(
        lookup(
            prefilter_by_keys(train, users, "user_id"),
            users,
            "user_id",
            "left_semi",
            probe=train,
        )
    )
    return low_rank.compute_residual_cells(
        feed_residuals.union(
            residuals(history_df, model).select(*feed_residuals.columns)
        )
    )


def scored_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the additive model and return the training ratings with predictions and residuals."""
    ratings = read_train(spark, data_dir)
    return residuals(
        ratings, fit_model(ratings, read_movies(spark, data_dir), in_sample=True)
    )


def materialize_train_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each training rating's user_id, movie_id and residual for jobs that read them more than once."""
    return materialize(scored_train(spark, data_dir).select(*PAIR_KEYS, "residual"))


def fit_and_score_splits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Fit the additive model and add its prediction to train and holdout as ``base``; train also gets ``residual``."""
    return score_splits(
        *train_and_model(spark, data_dir), read_holdout(spark, data_dir)
    )


def score_splits(
    train_ratings: DataFrame, model: RatingModel, holdout_ratings: DataFrame
) -> list[DataFrame]:
    """Score both splits as in ``fit_and_score_splits``, using an already fitted model."""
    train = residuals(train_ratings, model).selectExpr(
        *RATING_COLUMNS, "prediction AS base", "residual"
    )
    holdout = predict_stages(holdout_ratings, model).selectExpr(
        *RATING_COLUMNS, "pred_genre AS base"
    )
    return [train, materialize(holdout)]


def materialize_residual_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mean residual of each user-movie pair in the training ratings."""
    ratings = read_train(spark, data_dir)
    return pair_residuals(
        ratings, fit_model(ratings, read_movies(spark, data_dir), in_sample=True)
    )


def build_full_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    """Build the residual matrix of all users and movies."""
    return low_rank.build_residual_matrix(materialize_residual_cells(spark, data_dir))


def build_worst_block_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    """Build the residual matrix of the users and movies with the largest prediction errors."""
    return low_rank.build_residual_matrix(
        low_rank.select_worst_block(materialize_train_residuals(spark, data_dir))
    )


def stage_archives(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Export the stored archives as zip files to a staging directory under ``out_dir`` and return its path."""
    staging_dir = f"{out_dir}/downloads"
    export_archives(read_table(spark, data_dir, "rating_archives"), staging_dir)
    return staging_dir
