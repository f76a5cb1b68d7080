from __future__ import annotations

from ratinglab.models import tuning
from ratinglab.operators import sizing
from ratinglab.operators.profile import profile_ratings
from ratinglab.sources.scratch import materialize
from tests.support import rows, count_rows_shuffled


def test_user_aggregates_are_not_shuffled_without_hot_users(spark):
    fit_columns = (
        "id % 7 + 1 AS fitted_n",
        "cos(id % 7) AS fitted_excess",
        "id < 1000 AS is_test",
    )
    fitted_df = spark.range(4000).selectExpr(
        "id % 1000 AS user_id", "id % 7 AS movie_id", "sin(id) AS excess", *fit_columns
    )
    assert (
        count_rows_shuffled(
            spark, lambda: tuning._compute_test_rmse(materialize(fitted_df), [], [0, 3])
        )
        < 4500
    )


def test_large_table_profile_is_unchanged_with_hot_user_and_nulls(spark, monkeypatch):
    id_columns = (
        "if(id % 2 = 0, 0, nullif(id % 301, 5)) AS user_id",
        "nullif(id % 97, 3) AS movie_id",
    )
    ratings = materialize(
        spark.range(20_000).selectExpr(
            *id_columns, "nullif(id % 11, 9) / 2 AS rating", "nullif(id, 4) ts"
        )
    )
    expected = rows(profile_ratings(ratings))
    monkeypatch.setattr(
        sizing, "_STORED_BYTES_PER_TASK", sizing.estimated_bytes(ratings) // 70
    )
    assert rows(profile_ratings(ratings)) == expected
