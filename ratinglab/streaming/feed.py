"""Streaming jobs on the live rating feed, which has at-least-once delivery.

Duplicates may arrive after any delay and events may be months late, so there is no watermark: all seen event ids are
kept in the state store, which should be RocksDB on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglab.functions.validity import is_valid_rating
from ratinglab.functions.weeks import utc_date
from ratinglab.models.additive import RatingModel
from ratinglab.models.scoring import predict
from ratinglab.operators.catalogue import attach_catalogue
from ratinglab.operators.joins import lookup
from ratinglab.operators.smoothing import weekly_means
from ratinglab.sources import schemas
from ratinglab.sources.keyed import KeyedTable
from ratinglab.sources.scratch import materialize
from ratinglab.sources.versions import read_appended, save_tables
from ratinglab.streaming.batches import publish_batches


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate a streaming or batch feed by ``event_id``.

    Streaming deduplication shuffles without map-side aggregation, so a heavily duplicated event would overload a
    single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["event_id"], return_index=True)
            yield batch.take(first_indices)

    return (
        feed.mapInArrow(deduplicate, feed.schema) if feed.isStreaming else feed
    ).dropDuplicates(["event_id"])


def select_valid_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Return valid, deduplicated events. ``columns`` is explicit because Spark cannot prune through ``mapInArrow``."""
    return deduplicate_events(
        feed.where(is_valid_rating()).select("event_id", *columns)
    ).drop("event_id")


def start_cleaning(
    feed: DataFrame, movies: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events, then append valid ones with title and genres to ``clean`` and the rest to ``invalid``."""

    def publish(batch: DataFrame, version_number: int) -> None:
        events = materialize(batch)
        clean_events = attach_catalogue(events.where(is_valid_rating()), movies)
        save_tables(
            {"clean": clean_events, "invalid": events.where(~is_valid_rating())},
            out_dir,
            version_number,
        )

    return publish_batches(deduplicate_events(feed), out_dir, publish, interval)


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the valid events written by ``start_cleaning``."""
    return read_appended(
        spark, out_dir, "clean", f"{schemas.RATING_FEED}, title string, genres string"
    )


def read_invalid_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the invalid events quarantined by ``start_cleaning``."""
    return read_appended(spark, out_dir, "invalid", schemas.RATING_FEED)


def weekly_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_weekly_means``."""
    return KeyedTable(
        spark,
        out_dir,
        "week bigint, n bigint, mean_rating double, raw_effect double",
        ["week"],
    )


def start_weekly_means(
    feed: DataFrame, mean: float | None, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each week's count, mean and offset from a long-term ``mean``; late data updates its event-time week."""
    raw_effect = F.col("mean_rating") - F.lit(mean).cast("double")
    weekly = weekly_means(select_valid_events(feed, "rating", "ts")).withColumn(
        "raw_effect", raw_effect
    )
    return publish_batches(
        weekly,
        out_dir,
        weekly_table(feed.sparkSession, out_dir).replace,
        interval,
        "complete",
    )


def daily_error_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of running sums and derived error metrics maintained by ``start_error_monitoring``."""
    sums_ddl = "received_day date, n bigint, n_new_user bigint, errors double, squares double, mean_only_squares double"
    schema = f"{sums_ddl}, rmse double, mean_error double, rmse_mean_only double"
    return KeyedTable(spark, out_dir, schema, ["received_day"])


def start_error_monitoring(
    feed: DataFrame, model: RatingModel, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track the model's RMSE and bias, and the RMSE of a mean-only baseline, per UTC day of receipt."""
    table = daily_error_table(feed.sparkSession, out_dir)
    metrics = (
        "sqrt(squares / n) AS rmse",
        "errors / n AS mean_error",
        "sqrt(mean_only_squares / n) AS rmse_mean_only",
    )

    def publish(batch: DataFrame, version_number: int) -> None:
        scored = predict(materialize(batch), model).withColumn(
            "mean", model.trend.mean_column
        )
        sums = scored.groupBy(utc_date("received_at").alias("received_day")).agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(NOT known_user) AS n_new_user"),
            F.expr("sum(prediction - rating) AS errors"),
            F.expr("sum(pow(prediction - rating, 2)) AS squares"),
            F.expr("sum(pow(mean - rating, 2)) AS mean_only_squares"),
        )
        table.upsert(
            _add_stored_sums(table, sums).selectExpr("*", *metrics), version_number
        )

    return publish_batches(
        select_valid_events(feed, *schemas.RATING_COLUMNS, "received_at"),
        out_dir,
        publish,
        interval,
    )


def user_effect_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_user_updates``; ``leftover`` sums the residuals of a user's events."""
    schema = "user_id bigint, n_feed bigint, leftover double, n_train bigint, user_effect double"
    return KeyedTable(spark, out_dir, schema, ["user_id"])


def start_user_updates(
    feed: DataFrame, model: RatingModel, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update the effect of each user in the feed, treating events as training ratings; other model terms stay fixed."""
    table = user_effect_table(feed.sparkSession, out_dir)
    # The residual sum can be recovered from the regularized mean and its count, so training ratings are not needed.
    prior_weight = f"nvl(n, 0) + {model.shrinkage}D"
    user_effect_sql = f"(nvl(user_effect, 0) * ({prior_weight}) + leftover) / ({prior_weight} + n_feed)"

    def publish(batch: DataFrame, version_number: int) -> None:
        events = materialize(batch)
        sums = (
            model.trend.detrend(
                events, (model.movies.select("movie_id", "movie_effect"), "movie_id")
            )
            .groupBy("user_id")
            .agg(
                F.expr("count(*) AS n_feed"),
                F.expr("sum(excess - nvl(movie_effect, 0)) AS leftover"),
            )
        )
        trained_effects = lookup(
            model.users, events.select("user_id").distinct(), "user_id", "left_semi"
        )
        changes = _add_stored_sums(table, sums).join(trained_effects, "user_id", "left")
        columns = (
            *sums.columns,
            "nvl(n, 0) AS n_train",
            f"{user_effect_sql} AS user_effect",
        )
        table.upsert(changes.selectExpr(*columns), version_number)

    return publish_batches(
        select_valid_events(feed, *schemas.RATING_COLUMNS), out_dir, publish, interval
    )


def _add_stored_sums(table: KeyedTable, sums: DataFrame) -> DataFrame:
    """Add the table's stored sums to a batch's per-key sums, reading only the buckets for the batch's keys."""
    sums = materialize(sums)
    stored_sums = lookup(
        table.read(near=sums), sums.select(*table.keys), table.keys, "left_semi"
    ).select(*sums.columns)
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in sums.columns
        if name not in table.keys
    )
    return sums.union(stored_sums).groupBy(*table.keys).agg(*sum_exprs)
