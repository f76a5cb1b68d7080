"""Upsert new ratings and catalogue rows into stored tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.weeks import DAY
from ratinglab.operators.ranking import greatest_per_key
from ratinglab.operators.sizing import repartition_if_small
from ratinglab.sources import schemas
from ratinglab.sources.keyed import KeyedTable
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import materialize


def rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored table with one current rating per user and movie."""
    return KeyedTable(spark, path, schemas.RATINGS, PAIR_KEYS)


def catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored movie catalogue."""
    return KeyedTable(spark, path, schemas.MOVIES, ["movie_id"])


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-movie pair, breaking ties by the higher rating."""
    return greatest_per_key(
        repartition_if_small(ratings.select(*RATING_COLUMNS), PAIR_KEYS),
        PAIR_KEYS,
        ["ts", "rating"],
    )


def split_feed_by_day(feed: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a stored feed by ``received_at`` into at most ``max_batches`` chronological batches of whole UTC days."""
    day_expr = f"floor(unix_seconds(received_at) / {DAY})"
    first_day, last_day = feed.selectExpr(
        f"min({day_expr})", f"max({day_expr})"
    ).first()
    if first_day is None:
        return []
    batch_days = math.ceil((last_day - first_day + 1) / max_batches)
    range_filter = (
        "received_at >= timestamp_seconds({}) AND received_at < timestamp_seconds({})"
    )
    return [
        feed.where(range_filter.format(start * DAY, (start + batch_days) * DAY))
        for start in range(first_day, last_day + 1, batch_days)
    ]


def merge_ratings(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert valid ratings. Only a newer rating replaces a stored one, so this is idempotent and order-independent."""
    incoming = _join_stored_values(table, get_latest_ratings(batch))
    changes = incoming.where(
        "stored IS NULL OR struct(ts, rating) > struct(stored.ts, stored.rating)"
    )
    table.upsert(changes.drop("stored"))


def merge_movies(table: KeyedTable, movies: DataFrame) -> None:
    """Upsert ``movies`` (one row per movie) into the catalogue, overwriting the stored title and genres."""
    incoming = _join_stored_values(table, movies.select("movie_id", "title", "genres"))
    table.upsert(incoming.where("NOT struct(title, genres) <=> stored").drop("stored"))


def with_merge_outcome(table: KeyedTable, since_version: int = 1) -> DataFrame:
    """Return the table's rows with their ``outcome`` since the given version: inserted, updated or unchanged."""
    written = table.written_since(since_version)
    changes = _join_stored_values(table, written, up_to=since_version).where(
        ~_values(table, written).eqNullSafe(F.col("stored"))
    )
    outcomes = changes.selectExpr(
        *table.keys, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
    )
    return (
        table.read()
        .join(materialize(outcomes), list(table.keys), "left")
        .fillna("unchanged", "outcome")
    )


def _join_stored_values(
    table: KeyedTable, df: DataFrame, up_to: int | None = None
) -> DataFrame:
    """Add the ``stored`` values for each row's key, reading only the relevant buckets and shuffling only matches."""
    keys, df = list(table.keys), materialize(df)
    stored = table.read(up_to, near=df).select(
        *keys, _values(table, df).alias("stored")
    )
    return df.join(stored, keys, "left")


def _values(table: KeyedTable, df: DataFrame) -> Column:
    return F.struct(*(name for name in df.columns if name not in table.keys))
