"""Operators for the movie catalogue and its genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import SEPARATOR, genre_list, split_genres
from ratinglab.operators.joins import lookup
from ratinglab.operators.sizing import repartition_by_size

# The four genres reported in the profile and the pivot.
MAIN_GENRES = ("Drama", "Comedy", "Thriller", "Romance")


def attach_catalogue(df: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Add the named catalogue columns, by default title and genres; they are null for movies not in the catalogue."""
    columns = columns or ("title", "genres")
    return lookup(df, movies.select("movie_id", *columns), "movie_id").select(
        *df.columns, *columns
    )


def explode_genres(
    df: DataFrame,
    movies: DataFrame,
    keep_missing: bool = False,
    together: str | None = None,
) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie.

    Rows whose movie has no genre are dropped, or kept with genre '' if ``keep_missing`` is set. Genres are joined
    as a single array, so the fan-out happens after any shuffle. If ``together`` is given, rows are repartitioned
    by that column before exploding; it must have no hot keys.
    """
    genre_arrays = movies.select("movie_id", genre_list().alias("_genres"))
    explode = F.explode_outer if keep_missing else F.explode
    joined = lookup(df, genre_arrays, "movie_id")
    joined = repartition_by_size(joined, together) if together else joined
    exploded = joined.select(*df.columns, explode("_genres").alias("genre"))
    return exploded.fillna("", "genre") if keep_missing else exploded


def genre_bridge(movies: DataFrame) -> DataFrame:
    """Return one row per movie and distinct genre, with its position (``place``) and the movie's ``n_genres``."""
    return (
        movies.select("movie_id", genre_list().alias("labels"))
        .selectExpr(
            "movie_id",
            "size(labels) AS n_genres",
            "posexplode(labels) AS (position, genre)",
        )
        .selectExpr("movie_id", "genre", "position + 1 AS place", "n_genres")
    )


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Count the movies in each genre (``n_movies``) and those with no other genre (``n_alone``)."""
    counts = (
        F.expr("count(*) AS n_movies"),
        F.expr("count_if(n_genres = 1) AS n_alone"),
    )
    return genre_bridge(movies).groupBy("genre").agg(*counts)


def genre_columns(movies: DataFrame, n_columns: int) -> DataFrame:
    """Split the genre string into columns ``genre_1`` to ``genre_<n_columns>``, plus ``n_dropped`` and ``kept``."""
    return movies.select("movie_id", split_genres().alias("pieces")).selectExpr(
        "movie_id",
        *(
            f"get(pieces, {position}) AS genre_{position + 1}"
            for position in range(n_columns)
        ),
        f"greatest(array_size(pieces) - {n_columns}, 0) AS n_dropped",
        f"array_join(slice(pieces, 1, {n_columns}), '{SEPARATOR}') AS kept",
    )
