from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.operators import sizing
from ratinglab.operators.tastes import user_genre_means
from tests.support import assert_same_table, create_df


def test_genre_means_partition_count_scales_with_input_size(spark, monkeypatch):
    movies = create_df(
        spark, [(0, "A"), (1, "A|B"), (2, None)], "movie_id bigint, genres string"
    )
    columns = (
        "if(id % 3 = 0, 0, id % 5000) AS user_id",
        "id % 7 AS movie_id",
        "double(1 + id % 5) AS rating",
    )
    ratings = spark.range(60_000).selectExpr(*columns)
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    expected = user_genre_means(ratings, movies).toArrow()
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_TASK", 8 * 60_000 // n_tasks)
    means = user_genre_means(ratings, movies)
    assert_same_table(means.toArrow(), expected)
    assert means.select(F.spark_partition_id()).distinct().count() >= n_tasks
