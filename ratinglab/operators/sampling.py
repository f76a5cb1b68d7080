"""Deterministic key sampling. The same seed gives the same sample regardless of partitioning or row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.hashing import seeded_hash
from ratinglab.operators.ranking import top_rows


def sample_keys_by_activity(
    ratings: DataFrame, key: str, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` ratings and return their distinct keys with counts (``n_drawn``). Favours keys with many ratings."""
    hashed = ratings.select(
        key, seeded_hash(seed, "user_id", "movie_id", "ts").alias("ticket")
    )
    return (
        hashed.orderBy("ticket", key)
        .limit(n)
        .groupBy(key)
        .agg(F.expr("int(count(*)) AS n_drawn"))
    )


def sample_keys_uniform(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct keys uniformly, returning each with its sample position (``place``) and ``n_rows``."""
    key_counts = (
        df.groupBy(key)
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("ticket", seeded_hash(seed, key))
    )
    return top_rows(key_counts, ["ticket", key], n).select(key, "place", "n_rows")
