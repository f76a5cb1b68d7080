"""Find the ratings, users and movies with the largest errors, and compare those users with a random cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.models.additive import RatingModel
from ratinglab.operators.joins import lookup
from ratinglab.operators.ranking import top_rows
from ratinglab.operators.sampling import sample_keys_by_activity

COHORT_SIZE = 100
COHORT_SEED = 3


def top_ratings_by_error(scored: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows with the largest absolute residual, with their rank in ``place``."""
    return top_rows(
        scored, [F.abs("residual").desc(), "user_id", "movie_id", "ts", "rating"], n
    )


def top_keys_by_error(
    scored: DataFrame, key: str, n: int, residual_col: str = "residual"
) -> DataFrame:
    """Return the top ``n`` users or movies by maximum absolute error: the key, n, max_abs_residual and place."""
    return top_rows(
        _max_abs_residuals(scored, [key], residual_col),
        [F.desc("max_abs_residual"), key],
        n,
    )


def select_cohorts(
    ratings: DataFrame,
    scored: DataFrame,
    cohort_size: int = COHORT_SIZE,
    seed: int = COHORT_SEED,
) -> DataFrame:
    """Return (cohort, user_id) for the ``worst`` users by ``bias_residual`` and a ``random`` sample by activity."""
    worst_users = top_keys_by_error(
        scored, "user_id", cohort_size, "bias_residual"
    ).selectExpr("'worst' AS cohort", "user_id")
    return worst_users.union(
        sample_keys_by_activity(ratings, "user_id", cohort_size, seed).selectExpr(
            "'random'", "user_id"
        )
    )


def select_cohort_rows(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members' rows labelled with their ``cohort``. Rows of a user in both cohorts appear once in each."""
    return lookup(rows, members, "user_id", "inner")


def summarize_cohort_members(scored: DataFrame, model: RatingModel) -> DataFrame:
    """Summarize scored rows by cohort and user: n, max_abs_residual (before genre effects) and user_effect."""
    errors = _max_abs_residuals(scored, ["cohort", "user_id"], "bias_residual")
    return errors.join(model.users.select("user_id", "user_effect"), "user_id").select(
        *errors.columns, "user_effect"
    )


def compare_cohort_rating_stats(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return n_users, n_ratings, mean_rating and sd_rating for each cohort and for ``all`` users."""
    stat_exprs = (
        "count(DISTINCT user_id) AS n_users",
        "count(*) AS n_ratings",
        "avg(rating) AS mean_rating",
        "stddev_samp(rating) AS sd_rating",
    )
    cohort_stats = (
        select_cohort_rows(ratings, members)
        .groupBy("cohort")
        .agg(*map(F.expr, stat_exprs))
    )
    cohort_names = ratings.sparkSession.range(1).select(
        F.explode(F.lit(["worst", "random"])).alias("cohort")
    )
    filled_stats = cohort_names.join(cohort_stats, "cohort", "left").fillna(
        0, ["n_users", "n_ratings"]
    )
    return filled_stats.union(ratings.selectExpr("'all'", *stat_exprs))


def _max_abs_residuals(
    scored: DataFrame, keys: list[str], residual_col: str
) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.expr("count(*) AS n"), F.expr(f"max(abs({residual_col})) AS max_abs_residual")
    )
