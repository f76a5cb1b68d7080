"""Plain SQL definitions of the splits and samples."""

from ratinglab.plans.common_sql import DRAWN_BY_ACTIVITY, SPLIT, TRAIN

STRATIFIED_SPLIT = f"WITH {TRAIN}, {SPLIT} SELECT user_id, movie_id, rating, ts, stratum, drawn FROM split"

REPAIR_COLD_START = """
SELECT *, 'train' AS split, false AS moved FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, CASE WHEN known THEN 'holdout' ELSE 'train' END, NOT known
FROM (SELECT *, user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings) AS known
      FROM holdout_ratings)"""

SAMPLE_USERS_BY_ACTIVITY = f"""WITH {TRAIN}, {DRAWN_BY_ACTIVITY}
SELECT user_id, n_drawn, count(*) AS n_ratings FROM drawn_by_activity JOIN train USING (user_id) GROUP BY ALL"""

SAMPLE_USERS_UNIFORM = f"""WITH {TRAIN}
SELECT user_id, CAST(row_number() OVER (ORDER BY md5('4:' || user_id), user_id) AS INTEGER) AS place, n_ratings
FROM (SELECT user_id, count(*) AS n_ratings FROM train GROUP BY user_id) QUALIFY place <= 6000"""
