"""Rating statistics by genre, overall and per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.genres import genre_list
from ratinglab.functions.numeric import zero_if_missing
from ratinglab.operators.catalogue import explode_genres
from ratinglab.operators.distributions import summarize
from ratinglab.operators.joins import lookup, split_by_hot_keys
from ratinglab.operators.sizing import estimate_task_count, repartition_if_small
from ratinglab.sources.schemas import PAIR_KEYS


def genre_stats(
    ratings: DataFrame, movies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rating count ``n``, mean, exact median and standard deviation per group and genre."""
    counts = ratings.groupBy(*by, "movie_id", "rating").count()
    return summarize(
        explode_genres(counts, movies), "rating", [*by, "genre"], weight="count"
    )


def user_genre_means(
    ratings: DataFrame, movies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rating count ``n`` and ``mean_rating`` per group, user and genre."""

    def compute_means(df: DataFrame, partition_key: str | None = None) -> DataFrame:
        grouped = explode_genres(df, movies, together=partition_key).groupBy(
            *by, "user_id", "genre"
        )
        return grouped.agg(
            F.expr("count(*) AS n"), F.expr("avg(rating) AS mean_rating")
        )

    projected_df = ratings.select(*by, *PAIR_KEYS, "rating")
    if not estimate_task_count(projected_df):
        return compute_means(repartition_if_small(projected_df, PAIR_KEYS))
    # Partial aggregation would hold nearly one group per rating and genre, so it only pays off for hot user keys.
    regular_df, hot_df = split_by_hot_keys(projected_df, "user_id")
    regular_means = compute_means(regular_df, partition_key="user_id")
    return (
        regular_means if hot_df is None else regular_means.union(compute_means(hot_df))
    )


def with_genre_spread(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``spread``, the sample standard deviation of each user's means, to the output of ``user_genre_means``.

    Each window partition holds at most one row per genre.
    """
    return means.withColumn(
        "spread", F.stddev_samp("mean_rating").over(Window.partitionBy(*by, "user_id"))
    )


def user_genre_pivot(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Pivot to one row per user with the rating count ``n`` and a mean rating per lower-cased genre (0 if unrated)."""
    flags = {
        f"_is_{idx}": F.array_contains(genre_list(), genre)
        for idx, genre in enumerate(genres)
    }
    flagged_movies = movies.withColumns(flags).select("movie_id", *flags)
    mean_exprs = (
        zero_if_missing(F.expr(f"avg(rating) FILTER (WHERE {flag})")).alias(
            genre.lower()
        )
        for flag, genre in zip(flags, genres)
    )
    return (
        lookup(ratings, flagged_movies, "movie_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS n"), *mean_exprs)
    )
