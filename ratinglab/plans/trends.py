"""Rating trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.functions.weeks import nearest_week
from ratinglab.models.additive import fit_trend
from ratinglab.operators import smoothing
from ratinglab.operators.catalogue import explode_genres
from ratinglab.sources.tables import read_movies, read_table, read_train


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mean ratings with the model's five-year trend and a curve smoothed over a wider span."""
    return smoothing.rating_trend(read_train(spark, data_dir))


def genre_trend_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-year rating trend for each genre."""
    genre_ratings = explode_genres(
        read_train(spark, data_dir), read_movies(spark, data_dir)
    )
    weekly = smoothing.weekly_means(genre_ratings, by=["genre"])
    return smoothing.loess(
        weekly,
        "week",
        "mean_rating",
        "trend",
        neighbours=smoothing.TREND_WEEKS,
        by=["genre"],
    )


def time_effect_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time effect for every holdout and request week, gap-filling weeks without training ratings."""
    holdout, requests = (
        read_table(spark, data_dir, name)
        for name in ("holdout_ratings", "score_requests")
    )
    target_weeks = (
        holdout.select("ts")
        .union(requests.select("ts"))
        .select(nearest_week().alias("week"))
    )
    return smoothing.interpolate_gaps(
        fit_trend(read_train(spark, data_dir)).weeks,
        target_weeks,
        "week",
        "time_effect",
    )
