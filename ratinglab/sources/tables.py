"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.functions.validity import is_valid_rating
from ratinglab.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training ratings."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid holdout ratings used for evaluation."""
    return read_table(spark, data_dir, "holdout_ratings").where(is_valid_rating())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings from the feed, deduplicating redelivered events."""
    events = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    return (
        events.select("event_id", *schemas.RATING_COLUMNS).distinct().drop("event_id")
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue."""
    return read_table(spark, data_dir, "movies")
