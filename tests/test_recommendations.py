from __future__ import annotations

import random

from ratinglab.models import recommend
from ratinglab.models.additive import RatingModel, Trend
from ratinglab.plans.modelling import top_recommendations
from tests.brute_force import Truth, recommendations
from tests.odd_data import write_tables
from tests.support import SUNDAY, rows, count_rows_shuffled, setting


def check_recommendations(spark, data_dir, ratings, movies, users):
    requests = [(request_id, user, None, None) for request_id, user in enumerate(users)]
    write_tables(data_dir, ratings=ratings, movies=movies, score_requests=requests)
    result = top_recommendations(spark, str(data_dir)).toPandas()
    recommendations(result, Truth(str(data_dir)))
    return result


def test_recommends_remaining_movies_to_user_who_rated_almost_all(spark, tmp_path):
    rng = random.Random(5)
    movies = [
        (movie, "", "|".join(rng.sample("ABCDEF", rng.randrange(4))))
        for movie in range(1500)
    ]
    ratings = [
        (rng.randrange(1, 30), movie % 1500, rng.randrange(1, 11) / 2, SUNDAY)
        for movie in range(4000)
    ]
    ratings += [(0, movie, 3.0, SUNDAY) for movie in range(4, 1500)]
    result = check_recommendations(
        spark, tmp_path, ratings, movies, [*range(30), 77, 77, None]
    )
    assert sorted(result.movie_id[result.user_id == 0]) == [0, 1, 2, 3]


def test_tied_scores_read_only_one_candidate_page(spark, tmp_path, monkeypatch):
    calls, read_page = [], recommend._read_page
    monkeypatch.setattr(
        recommend, "_read_page", lambda *args: calls.append(args) or read_page(*args)
    )
    ratings = [(movie, movie, 4.0, SUNDAY) for movie in range(2000)]
    check_recommendations(
        spark,
        tmp_path,
        ratings,
        [(movie, "", "A") for movie in range(2000)],
        [3, 1999, 5000],
    )
    assert len(calls) == 1


def test_read_page_prunes_candidates_below_score_threshold(spark):
    active_users = spark.sql(
        "SELECT 1L AS user_id, 3D AS level, 'A' AS shelf, 1D AS bonus, 4D AS to_beat"
    )
    genre_effects = spark.sql(
        "SELECT 1L AS user_id, map('A', 1D, 'B', -1D) AS genre_effects"
    )
    genres_expr = "if(id = 7, array('A'), array('A', 'B')) AS movie_genres"
    movies = spark.range(1, 50).selectExpr(
        "id AS movie_id", "0D AS movie_effect", genres_expr
    )
    ranked_movies = movies.selectExpr("*", "'A' AS shelf", "movie_id AS position")
    assert [
        tuple(row)
        for row in recommend._read_page(
            active_users, genre_effects, ranked_movies, 1, 49
        ).collect()
    ] == [(1, 7, 4.0)]


def test_candidates_are_ranked_before_shuffle(spark):
    columns = (
        "id AS movie_id",
        "-id / 1000 AS movie_effect",
        "array(string(id % 20)) AS genres",
    )
    genre_effects_expr = "map_from_entries(transform(sequence(0, 19), genre -> struct(string(genre), 0D))) AS genre_effects"
    users = spark.range(500).selectExpr(
        "id AS user_id", "0D AS user_effect", genre_effects_expr
    )
    model = RatingModel(
        Trend(3.0, 1, None), 5, spark.range(240).selectExpr(*columns), users
    )
    results = []
    rated_pairs = users.selectExpr("user_id", "user_id % 5 AS movie_id")
    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(spark.sparkContext.defaultParallelism + 1),
    ):
        n_shuffled = count_rows_shuffled(
            spark,
            lambda: results.append(recommend.recommend(model, users, rated_pairs)),
        )
    # Every user has 240 candidates.
    assert n_shuffled < 500 * 100
    expected = [
        (user, movie) for user in range(500) for movie in range(11) if movie != user % 5
    ]
    assert rows(results[0], "user_id", "movie_id") == expected
