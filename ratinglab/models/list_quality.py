"""Ranking metrics for recommendation lists, using high holdout ratings as relevance labels."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.models.additive import RatingModel
from ratinglab.operators.joins import lookup, prefilter_by_keys
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import materialize

MIN_RELEVANT_RATING = 4.0


def get_relevant_pairs(
    holdout: DataFrame, train: DataFrame, model: RatingModel
) -> DataFrame:
    """Return distinct highly rated holdout pairs that are absent from training and whose movie has a fitted effect."""
    known_movies = model.movies.where("movie_effect IS NOT NULL").select("movie_id")
    relevant = lookup(
        holdout.where(F.col("rating") >= MIN_RELEVANT_RATING),
        known_movies,
        "movie_id",
        "left_semi",
    )
    relevant = materialize(relevant.select(*PAIR_KEYS).distinct())
    return lookup(
        relevant,
        prefilter_by_keys(train.select(*PAIR_KEYS), relevant, PAIR_KEYS).distinct(),
        PAIR_KEYS,
        "left_anti",
    )


def build_popularity_baseline(model: RatingModel) -> RatingModel:
    """Build a baseline model that recommends the movies with the most training ratings to every user."""
    movies = model.movies.withColumns(
        {"movie_effect": F.col("n").cast("double"), "genres": F.slice("genres", 1, 0)}
    )
    return replace(model, movies=movies, users=model.users.limit(0))


def evaluate_recommendations(
    recommendations: DataFrame, relevant: DataFrame, n: int
) -> DataFrame:
    """Evaluate top-``n`` recommendations (user_id, place, movie_id) over all users with a ``relevant`` pair.

    Return one row with n_users, n_hits, n_movies (distinct movies recommended) and mean precision, recall and NDCG.
    """
    dcg = F.expr("sum(1 / log2(place + 1)) AS gain")
    per_user = relevant.join(recommendations, list(PAIR_KEYS), "left").groupBy(
        "user_id"
    )
    per_user = per_user.agg(
        F.expr("count(*) AS liked"), F.expr("count(place) AS hits"), dcg
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    ndcg = F.coalesce("gain", F.lit(0.0)) / F.get(
        ideal_dcgs, F.expr(f"int(least(liked, {n})) - 1")
    )
    metrics = per_user.agg(
        F.expr("count(*) AS n_users"),
        F.expr("nvl(sum(hits), 0) AS n_hits"),
        F.expr(f"avg(hits / {n}) AS mean_precision"),
        F.expr("avg(hits / liked) AS mean_recall"),
        F.avg(ndcg).alias("mean_ndcg"),
    )
    n_movies = (
        recommendations.agg(F.count_distinct("movie_id")).scalar().alias("n_movies")
    )
    return metrics.select(
        "n_users", "n_hits", n_movies, "mean_precision", "mean_recall", "mean_ndcg"
    )
