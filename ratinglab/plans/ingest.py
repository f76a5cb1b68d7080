"""Ingest jobs: raw line parsing, archive extraction, snapshots and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab import workflows
from ratinglab.functions.validity import is_valid_rating
from ratinglab.operators import merging
from ratinglab.operators.quality import audit_rating_lines
from ratinglab.operators.ranking import greatest_per_key
from ratinglab.plans.common import stage_archives, resolve_output_folder
from ratinglab.sources.archives import read_archives
from ratinglab.sources.delimited import parse_movie_lines, parse_rating_lines
from ratinglab.sources.keyed import KeyedTable
from ratinglab.sources.schemas import RATING_COLUMNS
from ratinglab.sources.tables import read_movies, read_table, read_train
from ratinglab.sources.versions import load_tables, save_tables


def read_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and save raw rating lines as a typed table, quarantining malformed lines with a rejection reason."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    tables = {
        "ratings": parsed.accepted.select("line_id", *RATING_COLUMNS),
        "rejected_lines": parsed.rejected,
    }
    return save_tables(tables, resolve_output_folder(spark, out_dir)).read("ratings")


def rating_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per source file and validation status, with the first line id of each group."""
    return audit_rating_lines(read_table(spark, data_dir, "rating_lines"))


def read_movie_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and save raw catalogue lines as a table, quarantining lines without a valid movie id."""
    parsed = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    tables = {"movies": parsed.accepted, "rejected_lines": parsed.rejected}
    return save_tables(tables, resolve_output_folder(spark, out_dir)).read("movies")


def read_archive_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the lines of each archive's rating and catalogue files, and save the list of unreadable archives."""
    out_dir = resolve_output_folder(spark, out_dir)
    extracted = read_archives(spark, stage_archives(spark, data_dir, out_dir))
    save_tables({"unreadable_archives": extracted.unreadable()}, out_dir)
    return extracted.lines()


def prepare_train_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save train and holdout tables from the downloaded archives, and return their union with a ``split`` column."""
    out_dir = resolve_output_folder(spark, out_dir)
    workflows.prepare_snapshot(spark, stage_archives(spark, data_dir, out_dir), out_dir)
    return _union_splits(spark, out_dir).select(
        *RATING_COLUMNS, "title", "genres", "split"
    )


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a snapshot of the training and holdout ratings joined to the catalogue, and read it back."""
    out_dir = resolve_output_folder(spark, out_dir)
    train, holdout = (
        read_table(spark, data_dir, name) for name in ("ratings", "holdout_ratings")
    )
    workflows.save_snapshot(train, holdout, read_movies(spark, data_dir), out_dir)
    return _union_splits(spark, out_dir)


def upsert_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the ratings table in day-aligned batches, keeping the latest rating per user and movie."""
    table = _stored_ratings(spark, data_dir, out_dir)
    for batch in merging.split_feed_by_day(
        read_table(spark, data_dir, "rating_feed").where(is_valid_rating()), batches
    ):
        merging.merge_ratings(table, batch)
    return merging.with_merge_outcome(table)


def lookup_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the current rating for each request, reading only the buckets for the requested user-movie keys."""
    results = _stored_ratings(spark, data_dir, out_dir).lookup(
        read_table(spark, data_dir, "score_requests").drop("ts")
    )
    return results.selectExpr(
        "request_id", "user_id", "movie_id", "rating", "ts AS rated_ts"
    )


def merge_catalogue_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert parsed catalogue lines into the catalogue table, keeping the highest ``line_id`` per movie."""
    table = merging.catalogue_table(spark, resolve_output_folder(spark, out_dir))
    if not table.exists():
        table.replace(read_movies(spark, data_dir))
    updates = parse_movie_lines(read_table(spark, data_dir, "movie_lines")).accepted
    merging.merge_movies(table, greatest_per_key(updates, ["movie_id"], ["line_id"]))
    return merging.with_merge_outcome(table)


def _stored_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> KeyedTable:
    table = merging.rating_table(spark, resolve_output_folder(spark, out_dir))
    if not table.exists():
        table.replace(merging.get_latest_ratings(read_train(spark, data_dir)))
    return table


def _union_splits(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    tables = load_tables(spark, snapshot_dir)
    train, holdout = (
        tables[name].select(F.lit(name).alias("split"), "*")
        for name in ("train", "holdout")
    )
    return train.union(holdout)
