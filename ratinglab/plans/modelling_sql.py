"""Plain SQL definitions of the modelling jobs."""

from ratinglab.plans.common_sql import (
    BRIDGE,
    EVENTS,
    HOLDOUT,
    MODEL,
    PREDICTION,
    REQUESTS,
    RESIDUALS,
    SPLIT,
    TRAIN,
    model_ctes,
    terms_cte,
)

SCORED_HOLDOUT = f"{HOLDOUT}, {terms_cte('scored', 'holdout')}"
SCORED_REQUESTS = f"{REQUESTS}, {terms_cte('scored', 'requests')}"
_STAGE_PREDICTIONS = {
    "mean": "mu",
    "time": "pred_time",
    "movie_user": "pred_bias",
    "user_genre": PREDICTION,
}


def _leaderboard_sql(scored_table: str) -> str:
    return " UNION ALL ".join(
        f"""
SELECT {step} AS step, '{method}' AS method, count(*) AS n, sqrt(avg(pow({prediction} - rating, 2))) AS rmse
FROM {scored_table}"""
        for step, (method, prediction) in enumerate(_STAGE_PREDICTIONS.items(), start=1)
    )


FIT_RATING_MODEL = f"""WITH {MODEL}
SELECT 'mean' AS term, CAST(0 AS BIGINT) AS term_key, '' AS genre, n, mu AS effect FROM mean
UNION ALL SELECT 'time', week, '', n, effect FROM time_effects
UNION ALL SELECT 'movie', movie_id, '', n, effect FROM movie_effects
UNION ALL SELECT 'user', user_id, '', n, effect FROM user_effects
UNION ALL SELECT 'user_genre', user_id, genre, n, effect FROM genre_effects"""

MODEL_LEADERBOARD = f"WITH {MODEL}, {SCORED_HOLDOUT} {_leaderboard_sql('scored')}"

TRAINING_LEADERBOARD = f"""WITH {MODEL}, {SCORED_HOLDOUT}, {terms_cte("scored_train", "train")}
SELECT step, method, t.rmse AS train_rmse, h.rmse AS holdout_rmse, h.rmse - t.rmse AS gap
FROM ({_leaderboard_sql("scored_train")}) t JOIN ({_leaderboard_sql("scored")}) h USING (step, method)"""

HOLDOUT_PREDICTIONS = f"""WITH {MODEL}, {SCORED_HOLDOUT}
SELECT user_id, movie_id, rating, ts, week, mu AS pred_mean, pred_time, pred_bias, {PREDICTION} AS pred_genre
FROM scored"""

HOLDOUT_RMSE_BY_GENRE = f"""WITH {MODEL}, {SCORED_HOLDOUT}
SELECT coalesce(genre, '') AS genre, count(*) AS n, sqrt(avg(pow(pred_bias - rating, 2))) AS rmse_bias,
       sqrt(avg(miss * miss)) AS rmse_genre, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error
FROM (SELECT *, {PREDICTION} - rating AS miss FROM scored) LEFT JOIN bridge USING (movie_id) GROUP BY 1"""

TRAIN_RESIDUALS = f"WITH {RESIDUALS} SELECT * FROM residuals"

PREDICT_REQUESTS = f"""WITH {MODEL}, {SCORED_REQUESTS}
SELECT request_id, {PREDICTION} AS prediction, time_effect IS NOT NULL AS known_week,
       movie_effect IS NOT NULL AS known_movie, user_effect IS NOT NULL AS known_user,
       CAST(n_genres_known AS INTEGER) AS n_genres_known
FROM scored"""

EXPLAIN_PREDICTIONS = f"""WITH {MODEL}, {SCORED_REQUESTS}
SELECT request_id, 'mean' AS term, '' AS genre, mu AS effect FROM scored
UNION ALL SELECT request_id, 'time', '', coalesce(time_effect, 0) FROM scored
UNION ALL SELECT request_id, 'movie', '', coalesce(movie_effect, 0) FROM scored
UNION ALL SELECT request_id, 'user', '', coalesce(user_effect, 0) FROM scored
UNION ALL SELECT request_id, 'genre_mean', '', genre_mean FROM scored
UNION ALL SELECT request_id, 'total', '', pred_bias + genre_mean FROM scored
UNION ALL SELECT request_id, 'user_genre', genre, effect
          FROM requests JOIN bridge USING (movie_id) JOIN genre_effects USING (user_id, genre)"""

LAMBDA_CURVE = f"""WITH {MODEL}, {SPLIT},
grid AS (
    SELECT s.*, rating - (SELECT mu FROM mean) - effect AS excess, CAST(unnest(range(21)) AS INTEGER) AS lam,
           drawn AND user_id IN (SELECT user_id FROM split WHERE NOT drawn)
                 AND movie_id IN (SELECT movie_id FROM split WHERE NOT drawn) AS is_test
    FROM split s JOIN time_effects USING (week)),
by_movie AS (
    SELECT lam, movie_id, sum(excess) / (count(*) + lam) AS b_movie FROM grid WHERE NOT is_test GROUP BY lam, movie_id),
by_user AS (
    SELECT lam, user_id, sum(excess - b_movie) / (count(*) + lam) AS b_user
    FROM grid JOIN by_movie USING (lam, movie_id) WHERE NOT is_test GROUP BY lam, user_id),
scores AS (
    SELECT lam, count(*) AS n_test, sqrt(avg(pow(b_movie + b_user - excess, 2))) AS rmse
    FROM grid JOIN by_movie USING (lam, movie_id) JOIN by_user USING (lam, user_id) WHERE is_test GROUP BY lam)
SELECT lam, coalesce(n_test, 0) AS n_test, rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), lam) = 1 AS is_best
FROM (SELECT CAST(unnest(range(21)) AS INTEGER) AS lam) LEFT JOIN scores USING (lam)"""

TUNED_MODEL_REPORT = f"""
WITH best AS (SELECT coalesce(min(lam), 5) AS best_lam FROM ({LAMBDA_CURVE}) WHERE is_best),
{TRAIN}, {BRIDGE}, {model_ctes(shrinkage="(SELECT best_lam FROM best)")}, {SCORED_HOLDOUT}
SELECT step, method, (SELECT best_lam FROM best) AS best_lam, n, rmse FROM ({_leaderboard_sql("scored")})"""

GENRE_SHRINKAGE_CURVE = f"""WITH {MODEL}, {SCORED_HOLDOUT},
shrunk AS (
    SELECT lam, user_id, movie_id, avg(effect * n / (n + lam)) AS shrunk_mean
    FROM (SELECT DISTINCT user_id, movie_id, unnest(range(0, 31, 5)) AS lam FROM holdout)
    JOIN bridge USING (movie_id) JOIN genre_effects USING (user_id, genre) GROUP BY ALL),
misses AS (
    SELECT lam, greatest(1, least(5, pred_bias + coalesce(shrunk_mean, 0))) - rating AS miss
    FROM (SELECT *, unnest(range(0, 31, 5)) AS lam FROM scored) LEFT JOIN shrunk USING (lam, user_id, movie_id))
SELECT CAST(lam AS INTEGER) AS lam, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT unnest(range(0, 31, 5)) AS lam) LEFT JOIN misses USING (lam) GROUP BY 1"""

REFRESH_MODEL_FROM_FEED = f"""WITH {MODEL}, {EVENTS},
combined AS (SELECT * FROM train UNION ALL SELECT user_id, movie_id, rating, ts, week FROM feed_events),
{model_ctes("combined", prefix="new_")}
SELECT 'movie' AS side, movie_id AS id, coalesce(a.n, 0) AS n_before, b.n AS n_after, a.effect AS effect_before,
       b.effect AS effect_after
FROM new_movie_effects b LEFT JOIN movie_effects a USING (movie_id)
UNION ALL
SELECT 'user', user_id, coalesce(a.n, 0), b.n, a.effect, b.effect
FROM new_user_effects b LEFT JOIN user_effects a USING (user_id)"""

SIMILAR_MOVIES = f"""
WITH pair_means AS MATERIALIZED (
  SELECT user_id, movie_id, avg(bias_residual) AS value FROM ({TRAIN_RESIDUALS}) GROUP BY ALL),
norms AS (SELECT movie_id, sqrt(sum(value * value)) AS norm FROM pair_means GROUP BY ALL HAVING norm > 0),
unit AS MATERIALIZED (SELECT user_id, movie_id, value / norm AS value FROM pair_means JOIN norms USING (movie_id)),
cosines AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared, round(sum(a.value * b.value), 6) AS similarity
  FROM unit a JOIN unit b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING n_shared >= 5 AND similarity > 0)
SELECT c.movie_id, row_number() OVER (PARTITION BY c.movie_id ORDER BY similarity DESC, similar_id)::INT AS place,
  similar_id, m.title AS similar_title, n_shared, similarity
FROM cosines c LEFT JOIN movies m ON m.movie_id = c.similar_id
QUALIFY place <= 10"""

NEIGHBOUR_CORRECTION = f"""
WITH predicted AS MATERIALIZED ({HOLDOUT_PREDICTIONS}),
shifts AS (
  SELECT p.user_id, p.movie_id, count(*) AS n_neighbours, sum(similarity * value) / (sum(similarity) + 1) AS shift
  FROM (SELECT DISTINCT user_id, movie_id FROM predicted) p
  JOIN ({SIMILAR_MOVIES}) s ON s.movie_id = p.movie_id
  JOIN (SELECT user_id, movie_id, avg(bias_residual) AS value FROM ({TRAIN_RESIDUALS}) GROUP BY ALL) r
    ON r.user_id = p.user_id AND r.movie_id = s.similar_id
  GROUP BY ALL)
SELECT coalesce(n_neighbours, 0) AS n_neighbours, count(*) AS n, sqrt(avg(pow(pred_bias - rating, 2))) AS rmse_before,
  sqrt(avg(pow(pred_bias - coalesce(shift, 0) - rating, 2))) AS rmse_after
FROM predicted LEFT JOIN shifts USING (user_id, movie_id) GROUP BY 1"""
