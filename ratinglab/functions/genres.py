"""Expressions for pipe-delimited genre strings and per-user genre effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "|"


def split_genres(text: Column | str = "genres") -> Column:
    """Split a genre string, preserving order, empty values and duplicates. Null input returns null."""
    return F.split(text, f"\\{SEPARATOR}")


def genre_list(text: Column | str = "genres") -> Column:
    """Return the distinct non-empty genres, verbatim, in order of first appearance. Null input returns null."""
    return F.array_distinct(F.array_remove(split_genres(text), ""))


def with_genre_mean(df: DataFrame) -> DataFrame:
    """Add ``known_effects`` and their mean, ``genre_mean``, to rows with movie_genres and genre_effects."""
    with_effects = df.selectExpr("*", f"{known_effects_sql()} AS known_effects")
    return with_effects.selectExpr(
        "*", f"{mean_or_zero_sql('known_effects')} AS genre_mean"
    )


def known_effects_sql(effects_column: str = "genre_effects") -> str:
    """Return SQL that looks up each of ``movie_genres`` in the user's effects map, skipping missing entries."""
    return f"array_compact(transform(movie_genres, label -> try_element_at({effects_column}, label)))"


def mean_or_zero_sql(array_column: str) -> str:
    """Return SQL for the mean of an array column of doubles, defaulting to 0 for an empty or null array."""
    return f"nvl(try_divide(aggregate({array_column}, 0D, (total, value) -> total + value), array_size({array_column})), 0D)"
