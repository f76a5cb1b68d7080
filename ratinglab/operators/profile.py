"""Descriptive statistics for a ratings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import genre_list
from ratinglab.functions.numeric import is_finite, is_whole, zero_if_missing
from ratinglab.operators.catalogue import attach_catalogue
from ratinglab.operators.joins import lookup, split_by_hot_keys
from ratinglab.operators.ranking import greatest_per_key, with_row_numbers
from ratinglab.operators.sizing import repartition_by_size, estimate_task_count
from ratinglab.session import create_local_table
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import materialize


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single-row profile of a ratings table, without removing duplicates or invalid values."""
    finite_rating = F.when(is_finite(F.col("rating")), F.col("rating"))

    def aggregate_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_KEYS).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(rating = 0) AS n_zero"),
            F.expr("count_if(rating = 3) AS n_three"),
            F.expr("count_if(is_missing) AS n_missing"),
            F.count(finite_rating).alias("n_finite"),
            F.count_if(is_whole(finite_rating)).alias("n_whole"),
            F.sum(finite_rating).alias("stars"),
        )

    projected = ratings.selectExpr(
        *PAIR_KEYS, "rating", "rating IS NULL OR ts IS NULL AS is_missing"
    )
    if estimate_task_count(projected):
        # Partial aggregation would hold nearly one group per rating, so it only pays off for hot users.
        regular_rows, hot_rows = split_by_hot_keys(projected, "user_id")
        per_pair = aggregate_by_pair(repartition_by_size(regular_rows, "user_id"))
        per_pair = (
            per_pair
            if hot_rows is None
            else per_pair.union(aggregate_by_pair(hot_rows))
        )
    else:
        per_pair = aggregate_by_pair(projected)
    totals = [
        F.expr(f"sum({name}) FILTER (WHERE is_user) AS {name}")
        for name in per_pair.drop(*PAIR_KEYS).columns
    ]
    # Each pair is counted once under its user and once under its movie, so the totals use only the user rows.
    per_key = (
        per_pair.selectExpr(
            "*", "stack(2, true, user_id, false, movie_id) AS (is_user, id)"
        )
        .groupBy("is_user", "id")
        .agg(F.expr("count_if(n_rows > 1) AS n_repeated"), *totals)
    )

    def sum_over_users(name: str) -> str:
        return f"nvl(sum({name}) FILTER (WHERE is_user), 0)"

    return per_key.selectExpr(
        f"{sum_over_users('n_rows')} AS n_rows",
        f"{len(ratings.columns)} AS n_columns",
        "count(id) FILTER (WHERE is_user) AS n_users",
        "count(id) FILTER (WHERE NOT is_user) AS n_movies",
        *(
            f"{sum_over_users(name)} AS {name}"
            for name in ("n_zero", "n_three", "n_missing")
        ),
        f"{sum_over_users('n_repeated')} AS n_repeated_pairs",
        f"try_divide({sum_over_users('stars')}, {sum_over_users('n_finite')}) AS mean_rating",
        f"try_divide({sum_over_users('n_whole')}, {sum_over_users('n_finite')}) AS whole_star_share",
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count ``n``, ``share``, ``is_whole`` flag and frequency rank ``place`` of each finite rating value."""
    rating = F.col("rating")
    counts = (
        ratings.where(is_finite(rating))
        .groupBy((rating + 0.0).alias("rating"))
        .agg(F.expr("count(*) AS n"))
    )
    ranked = with_row_numbers(counts, [F.desc("n"), "rating"])
    share = F.col("n") / ranked.agg(F.sum("n")).scalar()
    return ranked.select(
        "rating",
        "n",
        share.alias("share"),
        is_whole(rating).alias("is_whole"),
        F.col("place").cast("int"),
    )


def most_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rated movie with its title, ``n_ratings`` and rank by rating count (``place``)."""
    ranked = with_row_numbers(
        _ratings_per_movie(ratings), [F.desc("n_ratings"), "movie_id"]
    )
    return ranked.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n_ratings", "place"
    )


def genre_match_counts(
    ratings: DataFrame, movies: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Count the ratings (``n_ratings``) and movies (``n_movies``) whose genres contain each regex, in one scan."""

    def count_matches(pattern: str):
        matches = F.col("genres").rlike(pattern)
        n_ratings = zero_if_missing(F.sum(F.when(matches, F.col("n_ratings"))))
        return F.struct(
            F.lit(pattern).alias("pattern"),
            n_ratings.alias("n_ratings"),
            F.count_if(matches).alias("n_movies"),
        )

    rated_movies = _ratings_per_movie(ratings).join(movies, "movie_id")
    return rated_movies.agg(
        F.array(*map(count_matches, patterns)).alias("counts")
    ).select(F.inline("counts"))


def approximate_distinct_counts(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Return ``n_ratings``, ``approx_users`` and ``approx_movies`` per genre, with overall totals under genre ''.

    Each task keeps two sketches per genre, so neither the exploded rows nor per-user data are shuffled. A theta sketch
    keeps the 2 ** precision smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    with_genres = lookup(
        ratings.select(*PAIR_KEYS),
        movies.select("movie_id", genre_list().alias("labels")),
        "movie_id",
    )
    overall_placeholder = create_local_table(
        ratings.sparkSession, [(None, None, 0, "")], "u long, m long, n int, g string"
    )
    return (
        with_genres.selectExpr(
            *PAIR_KEYS,
            "1 AS n",
            "explode(array_append(nvl(labels, array()), '')) AS genre",
        )
        .union(overall_placeholder)
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n_ratings"),
            F.theta_sketch_estimate(F.theta_sketch_agg("user_id", precision)).alias(
                "approx_users"
            ),
            F.theta_sketch_estimate(F.theta_sketch_agg("movie_id", precision)).alias(
                "approx_movies"
            ),
        )
    )


def lookup_ratings(
    pairs: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the title, rating count ``n_found`` and latest ``rating`` and ``rated_ts`` to each user-movie pair."""
    matched = lookup(
        ratings, pairs.select(*PAIR_KEYS).dropna().distinct(), PAIR_KEYS, "left_semi"
    )
    latest = greatest_per_key(
        matched.withColumnRenamed("ts", "rated_ts"),
        PAIR_KEYS,
        ["rated_ts", "rating"],
        count="n_found",
    )
    enriched = lookup(
        attach_catalogue(pairs, movies, "title"), materialize(latest), PAIR_KEYS
    )
    return enriched.fillna(0, "n_found").select(
        *pairs.columns, "title", "n_found", "rating", "rated_ts"
    )


def _ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.expr("count(*) AS n_ratings"))
