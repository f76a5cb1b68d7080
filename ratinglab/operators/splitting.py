"""Reproducible train and holdout splits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.hashing import seeded_hash
from ratinglab.operators.distributions import exact_quantile, value_counts
from ratinglab.operators.joins import enrich
from ratinglab.operators.ranking import with_running_totals
from ratinglab.operators.sizing import repartition_if_small
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import materialize_all, materialize_and_observe

# Strata are bounded by the minimum, the quartiles and the maximum of the rating.
_BREAK_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)
# The first three hex digits of the sampling hash (the "ticket" column) assign a row to one of 4096 buckets.
_BUCKET_DIGITS = 3
# Hashes are uniform, so the sampling cutoff almost always falls within this many buckets of its expected position.
_BORDER_BUCKETS = 48
_ZONES = range(3)
_DRAW_ORDER = ("ticket", "ts", "rating", "user_id", "movie_id")


def stratum_edges(ratings: DataFrame, weight: str | None = None) -> list[float]:
    """Return the upper edges of all strata but the last. For pre-aggregated input, ``weight`` is the count column."""
    quantiles = (
        exact_quantile("rating", probability) for probability in _BREAK_PROBABILITIES
    )
    return sorted(
        set(value_counts(ratings, "rating", weight=weight).agg(*quantiles).first())
    )[1:-1]


def stratified_split(
    ratings: DataFrame, fraction: float, seed: int, edges: list[float] | None = None
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` of the ``n`` valid ratings in each rating stratum.

    Returns the four rating columns plus ``stratum`` and the sample flag ``drawn``. Rows are sampled in order of the
    seeded hash of their user-movie pair, then ts and rating. Pass precomputed ``stratum_edges`` to save a scan.

    The ratings are hashed once and written without a shuffle to three ``zone`` partitions: below, around and above the
    expected cutoff hash. Counts observed during that write identify the zone containing each stratum's cutoff. Only
    that zone is counted by bucket, and only one bucket is ranked to find the last sampled row. Reading only the sampled
    or only the unsampled rows prunes the opposite partition.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The share must be above 0 and at most 1.")
    pair_hash = seeded_hash(seed, *PAIR_KEYS)
    bucket = F.conv(F.substring(pair_hash, 1, _BUCKET_DIGITS), 16, 10).cast("int")
    edges = stratum_edges(ratings) if edges is None else edges
    strata = range(1, len(edges) + 2)
    expected_cutoff = int(fraction * 16**_BUCKET_DIGITS)
    zone = F.expr(
        f"int(bucket >= {expected_cutoff - _BORDER_BUCKETS}) + int(bucket > {expected_cutoff + _BORDER_BUCKETS})"
    )
    sampling_cols = {
        "stratum": _value_for_stratum(edges, {n: n for n in strata}),
        "bucket": bucket,
    }
    count_exprs = (
        F.expr(f"count_if(stratum = {stratum} AND zone = {n})")
        for stratum, n in product(strata, _ZONES)
    )
    zoned_df = (
        repartition_if_small(ratings.select(*RATING_COLUMNS))
        .withColumns(sampling_cols)
        .withColumn("zone", zone)
    )
    staged_df, row_counts = materialize_and_observe(
        zoned_df, *count_exprs, partition_by=["zone"], compression="zstd"
    )
    zone_counts = dict(zip(strata, np.reshape(row_counts, (len(strata), len(_ZONES)))))
    quotas = {
        n: math.ceil(Fraction(str(fraction)) * int(counts.sum()))
        for n, counts in zone_counts.items()
        if counts.any()
    }
    cutoff_zones, quotas = _find_quota_cutoffs(zone_counts, quotas)
    first_zone = min(cutoff_zones.values(), default=0)
    last_zone = max(cutoff_zones.values(), default=0)
    boundary_df = staged_df.where(F.col("zone").between(first_zone, last_zone))
    bucket_counts = {
        stratum: np.zeros(16**_BUCKET_DIGITS, np.int64) for stratum in strata
    }
    for stratum, zone_id, bucket_id, count in (
        boundary_df.groupBy("stratum", "zone", "bucket").count().collect()
    ):
        bucket_counts[stratum][bucket_id] = count * (zone_id == cutoff_zones[stratum])
    cutoff_buckets, quotas = _find_quota_cutoffs(bucket_counts, quotas)
    cutoff_bucket = _value_for_stratum(edges, cutoff_buckets)
    candidates = boundary_df.where(F.col("bucket") == cutoff_bucket)
    quota = _value_for_stratum(edges, quotas).cast("bigint")
    cutoffs = _find_cutoff_rows(
        candidates.withColumns({"ticket": pair_hash, "quota": quota})
    )

    cutoff_keys = {
        row.stratum: F.struct(*(F.lit(row[name]).alias(name) for name in _DRAW_ORDER))
        for row in cutoffs
    }
    within_cutoff = F.struct(
        pair_hash.alias("ticket"), *_DRAW_ORDER[1:]
    ) <= _value_for_stratum(edges, cutoff_keys)
    is_sampled = F.when(F.col("bucket") == cutoff_bucket, within_cutoff).otherwise(
        F.col("bucket") < cutoff_bucket
    )
    is_sampled = (F.col("zone") <= last_zone) & (
        (F.col("zone") < first_zone) | is_sampled
    )
    split_df = staged_df.select(*RATING_COLUMNS, "stratum", is_sampled.alias("drawn"))
    for row in cutoffs:
        if row.taken < row.copies:
            is_duplicate = reduce(
                and_, (F.col(name) == row[name] for name in RATING_COLUMNS)
            )
            split_df = split_df.where(~is_duplicate).union(
                _expand_cutoff_duplicates(ratings.sparkSession, row)
            )
    return split_df


def repair_cold_start(
    train: DataFrame, holdout: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Move holdout rows with an unseen key to train, and return all rows with ``split`` and ``moved`` columns.

    Keys are checked independently in a single pass, so moved rows do not add to the set of known keys.
    """
    flagged = flag_known_keys(holdout, train, keys)
    all_keys_known = " AND ".join(f"`known_{key}`" for key in keys)
    split_expr = f"if({all_keys_known}, 'holdout', 'train') AS split"
    reassigned = flagged.selectExpr(
        *train.columns, split_expr, f"NOT ({all_keys_known}) AS moved"
    )
    return train.selectExpr("*", "'train' AS split", "false AS moved").union(reassigned)


def split_train_holdout(
    ratings: DataFrame, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return a stratified train/holdout split, moving holdout rows with a cold-start user or movie to train."""
    split_df = stratified_split(ratings, fraction, seed).drop("stratum")
    repaired = repair_cold_start(split_df.where("NOT drawn"), split_df.where("drawn"))
    train, holdout = (
        repaired.where(F.col("split") == name).select(*RATING_COLUMNS)
        for name in ("train", "holdout")
    )
    return train, holdout


def known_keys(train: DataFrame, keys: Sequence[str]) -> list[tuple[DataFrame, str]]:
    """Build (lookup table, join key) pairs for ``enrich``, flagging each key's distinct values with ``known_<key>``."""
    lookup_tables = (
        train.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        for key in keys
    )
    return list(zip(materialize_all(*lookup_tables), keys))


def flag_known_keys(df: DataFrame, train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``known_<key>`` flag for each key column, indicating whether the value occurs in ``train``."""
    return enrich(df, *known_keys(train, keys)).fillna(
        False, [f"known_{key}" for key in keys]
    )


def _value_for_stratum(
    edges: list[float], values: Mapping[int, Column | int]
) -> Column:
    """Map each row to its stratum's value. Strata are right-closed and 1-based; empty strata may be omitted."""
    case_expr = F.lit(values.get(len(edges) + 1))
    for stratum, edge in reversed(list(enumerate(edges, start=1))):
        case_expr = F.when(F.col("rating") <= edge, values.get(stratum)).otherwise(
            case_expr
        )
    return case_expr


def _find_quota_cutoffs(
    counts: Mapping[int, np.ndarray], quotas: Mapping[int, int]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return, per stratum, the index where the cumulative count reaches the quota and how many rows to take there."""
    cutoffs = {
        stratum: int(counts[stratum].cumsum().searchsorted(quota))
        for stratum, quota in quotas.items()
    }
    return cutoffs, {
        stratum: quotas[stratum] - int(counts[stratum][:idx].sum())
        for stratum, idx in cutoffs.items()
    }


def _find_cutoff_rows(candidates: DataFrame) -> list[Row]:
    """Return each stratum's last sampled row with its total (``copies``) and sampled (``taken``) occurrence counts."""
    distinct_rows = candidates.groupBy("stratum", "quota", *_DRAW_ORDER).agg(
        F.expr("count(*) AS copies")
    )
    ranked = with_running_totals(distinct_rows, _DRAW_ORDER, "copies", by=["stratum"])
    return (
        ranked.selectExpr("*", "quota - running + copies AS taken")
        .where("taken BETWEEN 1 AND copies")
        .collect()
    )


def _expand_cutoff_duplicates(spark: SparkSession, cutoff: Row) -> DataFrame:
    """Rebuild duplicate rows that span the cutoff, numbering them with a range since no column distinguishes them."""
    literals = (
        F.lit(cutoff[name]).alias(name) for name in (*RATING_COLUMNS, "stratum")
    )
    return spark.range(cutoff.copies).select(
        *literals, (F.col("id") < cutoff.taken).alias("drawn")
    )
