"""End-to-end jobs that read and write directories: snapshot preparation, reporting, and the full study pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.validity import is_valid_rating
from ratinglab.functions.weeks import epoch_to_timestamp
from ratinglab.models import low_rank
from ratinglab.models.additive import RatingModel, fit_model
from ratinglab.models.evaluation import leaderboard
from ratinglab.models.scoring import STAGES, predict_stages, residuals
from ratinglab.models.storage import load_model, read_model, save_model
from ratinglab.models.tuning import tune_shrinkage
from ratinglab.operators.catalogue import attach_catalogue
from ratinglab.operators.profile import profile_ratings
from ratinglab.operators.quality import require_known_keys, require_predictions
from ratinglab.operators.ranking import greatest_per_key
from ratinglab.operators.sizing import repartition_if_small
from ratinglab.operators.splitting import split_train_holdout
from ratinglab.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, read_archives
from ratinglab.sources.delimited import parse_movie_lines, parse_rating_lines
from ratinglab.sources.schemas import RATING_COLUMNS
from ratinglab.sources.scratch import materialize, materialize_all
from ratinglab.sources.versions import (
    Version,
    latest_version,
    list_versions,
    save_tables,
)
from ratinglab.streaming.feed import select_valid_events

HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 1


def save_snapshot(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    snapshot_dir: str,
    **extra_tables: DataFrame,
) -> Version:
    """Publish ``train`` and ``holdout`` enriched with rated_at, title and genres, plus ``movies`` and any extra tables."""

    def enrich_ratings(df: DataFrame) -> DataFrame:
        # Derive rated_at from ts after the join to keep the join input narrow.
        joined = attach_catalogue(repartition_if_small(df), movies).withColumn(
            "rated_at", epoch_to_timestamp()
        )
        return joined.select(*joined.drop("title", "genres").columns, "title", "genres")

    return save_tables(
        {
            "train": enrich_ratings(train),
            "holdout": enrich_ratings(holdout),
            "movies": movies,
            **extra_tables,
        },
        snapshot_dir,
    )


def prepare_snapshot(
    spark: SparkSession,
    archive_dir: str,
    snapshot_dir: str,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> Version:
    """Build a snapshot from a directory of zip archives, with a stratified holdout whose users and movies all appear in train.

    Movies are deduplicated by keeping the last line in the latest archive. Invalid input is quarantined in the tables
    ``unreadable_archives`` and ``rejected_lines``.
    """
    archives = read_archives(spark, archive_dir)
    rating_lines = parse_rating_lines(archives.lines(RATINGS_MEMBER))
    movie_lines = parse_movie_lines(archives.lines(MOVIES_MEMBER))
    latest_movies = greatest_per_key(
        movie_lines.accepted, ["movie_id"], ["archive_id", "member", "line_no"]
    )
    ratings, movies = materialize_all(
        rating_lines.accepted.select(*RATING_COLUMNS),
        latest_movies.select("movie_id", "title", "genres"),
    )
    return save_snapshot(
        *split_train_holdout(ratings, holdout_fraction, seed),
        movies,
        snapshot_dir,
        unreadable_archives=archives.unreadable(),
        rejected_lines=rating_lines.rejected.unionByName(movie_lines.rejected),
    )


def write_report(spark: SparkSession, snapshot_dir: str, report_dir: str) -> Version:
    """Tune the shrinkage on a snapshot's train table, refit with it, and evaluate every model stage on the holdout.

    Publishes the tables ``sizes``, ``weekly_trend``, ``lambda_curve`` and ``leaderboard``.
    """
    snapshot = latest_version(spark, snapshot_dir)
    train, holdout = _read_valid_splits(snapshot)
    tuning = tune_shrinkage(train)
    scores = leaderboard(predict_stages(holdout, tuning.refit(snapshot.read("movies"))))
    train_size, holdout_size = (
        profile_ratings(snapshot.read(name)).select(F.lit(name).alias("split"), "*")
        for name in ("train", "holdout")
    )
    tables = {
        "sizes": train_size.union(holdout_size),
        "weekly_trend": tuning.weeks,
        "lambda_curve": tuning.curve,
        "leaderboard": scores.select(
            "step", "method", F.lit(tuning.best).alias("best_lam"), "n", "rmse"
        ),
    }
    return save_tables(tables, report_dir)


def run_study(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Run the full pipeline on a directory of archives and return the leaderboard of all five model stages.

    The pipeline stages ``snapshot``, ``model``, ``residuals``, ``predictions`` and ``leaderboard`` each publish to their
    own directory under ``out_dir`` and read only published upstream outputs. A restart skips completed stages.
    """

    def run_stage(name: str, build: Callable[[str], Version]) -> Version:
        versions = list_versions(spark, f"{out_dir}/{name}")
        return versions[-1] if versions else build(f"{out_dir}/{name}")

    def run_table_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return run_stage(
            name, lambda stage_dir: save_tables({name: build()}, stage_dir)
        ).read(name)

    def fit_and_save_model(model_dir: str) -> Version:
        require_known_keys(holdout, train)
        return save_model(fit_model(train, snapshot.read("movies")), model_dir)

    def predict_holdout() -> DataFrame:
        correction = low_rank.fit_correction(
            low_rank.select_worst_block(train_residuals), holdout
        )
        predictions = correction.apply(
            predict_stages(holdout, model), base="pred_genre"
        )
        return require_predictions(predictions, list(stage_columns.values()))

    stage_columns = {**STAGES, "low_rank": "prediction"}
    snapshot = run_stage(
        "snapshot", lambda stage_dir: prepare_snapshot(spark, archive_dir, stage_dir)
    )
    train, holdout = _read_valid_splits(snapshot)
    model = read_model(run_stage("model", fit_and_save_model))
    train_residuals = run_table_stage("residuals", lambda: residuals(train, model))
    holdout_predictions = run_table_stage("predictions", predict_holdout)
    return run_table_stage(
        "leaderboard", lambda: leaderboard(holdout_predictions, stage_columns)
    )


def refresh_model(
    ratings: DataFrame, feed: DataFrame, movies: DataFrame, model_dir: str
) -> RatingModel:
    """Refit a saved model on its valid ratings plus the stored feed events, and publish it as a new version.

    A new global mean and trend change every effect, so the model is refit from scratch. This also makes reruns safe.
    """
    shrinkage = load_model(ratings.sparkSession, model_dir).shrinkage
    combined = ratings.select(*RATING_COLUMNS).union(
        materialize(select_valid_events(feed, *RATING_COLUMNS))
    )
    return read_model(save_model(fit_model(combined, movies, shrinkage), model_dir))


def _read_valid_splits(snapshot: Version) -> list[DataFrame]:
    return [
        snapshot.read(name).where(is_valid_rating()).select(*RATING_COLUMNS)
        for name in ("train", "holdout")
    ]
