"""Plain SQL definitions of the error analysis jobs."""

from ratinglab.plans.common_sql import (
    DRAWN_BY_ACTIVITY,
    RESIDUALS,
    box_stats_sql,
    histogram_sql,
    model_ctes,
)
from ratinglab.plans.modelling_sql import LAMBDA_CURVE

MEMBERS = f"""{RESIDUALS}, {DRAWN_BY_ACTIVITY},
described AS (
    SELECT user_id, count(*) AS n, max(abs(bias_residual)) AS max_abs_residual, effect AS user_effect
    FROM residuals JOIN user_effects USING (user_id) GROUP BY user_id, effect),
members AS (
    (SELECT 'worst' AS cohort, * FROM described ORDER BY max_abs_residual DESC, user_id LIMIT 100)
    UNION ALL SELECT 'random', * FROM described SEMI JOIN drawn_by_activity USING (user_id))"""

WORST_PREDICTIONS = f"""WITH {RESIDUALS}
SELECT CAST(row_number() OVER (ORDER BY abs(residual) DESC, user_id, movie_id, ts, rating) AS INTEGER) AS place,
       user_id, movie_id, rating, ts, title, prediction, residual
FROM residuals LEFT JOIN movies USING (movie_id) QUALIFY place <= 100"""

RESIDUAL_SPOT_CHECK = f"""WITH {RESIDUALS},
drawn_movies AS (SELECT movie_id FROM train ORDER BY md5('5:' || user_id || ':' || movie_id || ':' || ts) LIMIT 50),
drawn_users AS (SELECT user_id FROM train ORDER BY md5('6:' || user_id || ':' || movie_id || ':' || ts) LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY abs(residual) DESC, user_id, movie_id, ts, rating) AS INTEGER) AS place,
       user_id, movie_id, rating, ts, title, prediction, residual,
       (SELECT CAST(count(DISTINCT movie_id) AS INTEGER) FROM drawn_movies) AS n_movies,
       (SELECT CAST(count(DISTINCT user_id) AS INTEGER) FROM drawn_users) AS n_users
FROM residuals LEFT JOIN movies USING (movie_id)
WHERE movie_id IN (FROM drawn_movies) AND user_id IN (FROM drawn_users) QUALIFY place <= 100"""

WORST_USERS_AND_MOVIES = (
    f"WITH {RESIDUALS} SELECT side, id, place, n, max_abs_residual FROM worst"
)

MOVIE_RESIDUAL_BOXES = f"""WITH {RESIDUALS}, errors AS (SELECT movie_id, residual AS x FROM residuals)
{box_stats_sql("errors", "movie_id")}"""

COHORT_MEMBERS = f"WITH {MEMBERS} SELECT * FROM members"

COHORT_RATING_STATS = f"""WITH {MEMBERS}
SELECT cohort, count(DISTINCT user_id) AS n_users, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating
FROM (VALUES ('worst'), ('random'), ('all')) cohorts(cohort)
LEFT JOIN (SELECT cohort, user_id FROM members UNION ALL SELECT 'all', user_id FROM described) USING (cohort)
LEFT JOIN train USING (user_id) GROUP BY cohort"""

COHORT_USER_EFFECT_HISTOGRAM = f"""WITH {MEMBERS}, effects AS (SELECT cohort, user_effect AS x FROM members)
{histogram_sql("effects", "cohort", same_range="PARTITION BY cohort")}"""

COHORT_GENRE_STUDY = f"""WITH {MEMBERS}
SELECT cohort, genre, count(*) AS n, avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS sd_rating,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY round(avg(rating), 9), genre) AS INTEGER) AS place
FROM members JOIN train USING (user_id) JOIN bridge USING (movie_id) GROUP BY cohort, genre"""

COHORT_TASTE_PROFILES = f"""WITH {MEMBERS}
SELECT cohort, user_id, genre, count(*) AS n, avg(rating) AS mean_rating,
       stddev_samp(avg(rating)) OVER (PARTITION BY cohort, user_id) AS spread
FROM members JOIN train USING (user_id) JOIN bridge USING (movie_id) GROUP BY cohort, user_id, genre"""

COHORT_RESIDUAL_BOXES = f"""WITH {MEMBERS},
errors AS (
    SELECT cohort, genre, bias_residual AS x FROM members JOIN residuals USING (user_id) JOIN bridge USING (movie_id))
{box_stats_sql("errors", "cohort, genre")}"""

TUNED_ERROR_REPORT = f"""
WITH best AS (SELECT coalesce(min(lam), 5) AS best_lam FROM ({LAMBDA_CURVE}) WHERE is_best),
{MEMBERS.replace(model_ctes(), model_ctes(shrinkage="(SELECT best_lam FROM best)"))},
errors AS (
    SELECT cohort, genre, user_id, rating, bias_residual AS x
    FROM members JOIN residuals USING (user_id) JOIN bridge USING (movie_id)),
means AS (SELECT cohort, genre, avg(rating) AS x FROM errors GROUP BY cohort, genre, user_id)
SELECT *
FROM (SELECT cohort, genre, (SELECT best_lam FROM best) AS best_lam, count(*) AS n, avg(rating) AS mean_rating,
             median(rating) AS median_rating, stddev_samp(rating) AS sd_rating
      FROM errors GROUP BY cohort, genre)
JOIN ({box_stats_sql("errors", "cohort, genre")}) USING (cohort, genre, n)
JOIN (SELECT cohort, genre, min(bin_low) AS bins_from, max(bin_high) AS bins_to,
             list(n_users ORDER BY bin) AS mean_histogram
      FROM ({histogram_sql("means", "cohort, genre", same_range="PARTITION BY cohort")})
      GROUP BY cohort, genre) USING (cohort, genre)"""
