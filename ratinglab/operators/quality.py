"""Data quality checks for input files and model assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.errors import DataCheckError
from ratinglab.functions.validity import is_valid_rating
from ratinglab.functions.weeks import nearest_week
from ratinglab.operators.joins import enrich, lookup
from ratinglab.operators.splitting import flag_known_keys, known_keys
from ratinglab.sources.delimited import rating_line_status
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import materialize

# Maps each coverage check to the predicate that selects the holdout rows violating it.
_COVERAGE_CHECKS = {
    "invalid": "NOT valid",
    "unknown_user": "valid AND known_user_id IS NULL",
    "unknown_movie": "valid AND known_movie_id IS NULL",
    "unknown_week": "valid AND known_week IS NULL",
    "uncatalogued": "valid AND catalogued IS NULL",
    "pair_in_train": "valid AND known_pair IS NOT NULL",
    "row_in_train": "valid AND known_row IS NOT NULL",
}


def audit_rating_lines(lines: DataFrame) -> DataFrame:
    """Return ``n_lines``, their ``share`` of the file and the ``first_line_id`` for each file and line status."""
    return (
        lines.groupBy("file_name", rating_line_status().alias("status"))
        .agg(F.expr("count(*) AS n_lines"), F.expr("min(line_id) AS first_line_id"))
        .withColumn(
            "share",
            F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy("file_name")),
        )
        .select("file_name", "status", "n_lines", "share", "first_line_id")
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return user-movie pairs with more than one rating. ``n_versions`` is 1 if the rows are exact duplicates."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_versions"),
            F.expr("min(rating) AS min_rating"),
            F.expr("max(rating) AS max_rating"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
        .where("n_rows > 1")
    )


def check_holdout_coverage(
    train: DataFrame, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count invalid, unseen or leaked holdout data, returning ``n_rows``, ``n_users`` and ``n_movies`` per check.

    ``train`` should contain only valid ratings, while ``holdout`` should be unfiltered.
    """
    annotated = holdout.withColumns(
        {"valid": is_valid_rating(), "week": nearest_week()}
    )
    overlap = materialize(
        lookup(
            train, holdout.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
        ).distinct()
    )
    flagged = enrich(
        annotated,
        *known_keys(train.withColumn("week", nearest_week()), [*PAIR_KEYS, "week"]),
        (movies.selectExpr("movie_id", "true AS catalogued"), "movie_id"),
        (overlap.selectExpr(*PAIR_KEYS, "true AS known_pair").distinct(), PAIR_KEYS),
        (overlap.selectExpr(*RATING_COLUMNS, "true AS known_row"), RATING_COLUMNS),
    )
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _COVERAGE_CHECKS.items()
    )
    violations = flagged.selectExpr(
        f"explode(array({check_exprs})) AS check_name", *PAIR_KEYS, "1 AS n"
    ).dropna(subset="check_name")
    # Add a zero-count row per check so that checks without violations still appear in the output.
    placeholders = holdout.sparkSession.range(1).select(
        F.explode(F.lit(list(_COVERAGE_CHECKS))), F.lit(None), F.lit(None), F.lit(0)
    )
    return (
        violations.union(placeholders)
        .groupBy("check_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("count(DISTINCT movie_id) AS n_movies"),
        )
    )


def require_known_keys(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> None:
    """Raise ``DataCheckError`` if any holdout key (by default, a user or movie) is missing from ``train``."""
    all_keys_known = " AND ".join(f"`known_{key}`" for key in keys)
    if (
        n_unseen := flag_known_keys(holdout, train, keys)
        .where(f"NOT ({all_keys_known})")
        .count()
    ):
        raise DataCheckError(
            f"{n_unseen} holdout rows have a {' or '.join(keys)} that is not in train."
        )


def require_predictions(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make any job that reads these prediction columns fail on a null or NaN, without an extra pass over the data."""
    check_template = "coalesce(nanvl(`{0}`, NULL), raise_error('A prediction is missing in column {0}.'))"
    return predictions.withColumns(
        {name: F.expr(check_template.format(name)) for name in columns}
    )
