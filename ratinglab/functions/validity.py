"""Validation rule for the ratings used in models and statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the star rating scale.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0


def is_valid_rating() -> Column:
    """Check that user_id, movie_id, rating and ts are non-null and the rating is in range. Never returns null."""
    return F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL"
        f" AND rating >= {LOWEST_RATING}D AND rating <= {HIGHEST_RATING}D"
    )
