"""Plain SQL definitions of the profiling jobs."""

from ratinglab.plans.common_sql import HOLDOUT, IS_VALID, TRAIN

DATASET_OVERVIEW = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, 4 AS n_columns, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(*) FILTER (rating = 0) AS n_zero,
       count(*) FILTER (rating = 3) AS n_three, count(*) FILTER (rating IS NULL OR ts IS NULL) AS n_missing,
       (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY user_id, movie_id HAVING count(*) > 1))
           AS n_repeated_pairs,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating,
       avg(CAST(rating = floor(rating) AS INTEGER)) FILTER (isfinite(rating)) AS whole_star_share
FROM {table}""" for table in ("ratings", "holdout_ratings"))

RATING_DISTRIBUTION = """
SELECT rating, n, n / sum(n) OVER () AS share, rating = floor(rating) AS is_whole,
       CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS place
FROM (SELECT rating, count(*) AS n FROM ratings WHERE isfinite(rating) GROUP BY rating)"""

MOST_RATED_MOVIES = """
SELECT movie_id, title, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""

GENRE_MATCH_COUNTS = """
SELECT pattern, count(movie_id) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) patterns(pattern)
LEFT JOIN (SELECT movie_id, genres FROM ratings JOIN movies USING (movie_id)) ON contains(genres, pattern)
GROUP BY pattern"""

LOOKUP_RATINGS = f"""WITH {TRAIN},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n FROM train
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
SELECT request_id, user_id, movie_id, title, coalesce(n, 0) AS n_found, rating, latest.ts AS rated_ts
FROM score_requests LEFT JOIN latest USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)"""

REPEATED_PAIR_CHECK = f"""WITH {TRAIN}
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (rating, ts)) AS n_versions, min(rating) AS min_rating,
       max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM train GROUP BY user_id, movie_id HAVING count(*) > 1"""

HOLDOUT_COVERAGE_CHECK = f"WITH {TRAIN}, {HOLDOUT}" + " UNION ALL ".join(
    f"""
SELECT '{check_name}' AS check_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM {from_clause}"""
    for check_name, from_clause in {
        "invalid": f"holdout_ratings WHERE ({IS_VALID}) IS NOT TRUE",
        "unknown_user": "holdout ANTI JOIN train USING (user_id)",
        "unknown_movie": "holdout ANTI JOIN train USING (movie_id)",
        "unknown_week": "holdout ANTI JOIN train USING (week)",
        "uncatalogued": "holdout ANTI JOIN movies USING (movie_id)",
        "pair_in_train": "holdout SEMI JOIN train USING (user_id, movie_id)",
        "row_in_train": "holdout SEMI JOIN train USING (user_id, movie_id, rating, ts)",
    }.items()
)
