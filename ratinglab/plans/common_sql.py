"""Common table expressions shared by the DuckDB reference queries."""

IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
WEEK = "CAST(floor((ts + 43200) / 604800) AS BIGINT) * 604800 + 259200"

TRAIN = f"train AS (SELECT *, {WEEK} AS week FROM ratings WHERE {IS_VALID})"
HOLDOUT = f"holdout AS (SELECT *, {WEEK} AS week FROM holdout_ratings WHERE {IS_VALID})"
EVENTS = f"feed_events AS (SELECT DISTINCT *, {WEEK} AS week FROM rating_feed WHERE {IS_VALID})"
REQUESTS = f"requests AS (SELECT *, {WEEK} AS week FROM score_requests)"
BRIDGE = """bridge AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""


def local_linear_trend_sql(cte_name: str, table: str) -> str:
    """Build a CTE that adds the 260-week local linear ``trend`` to ``table`` (series, week, n, mean_rating)."""
    return f"""{cte_name} AS (
    WITH pairs AS (
        SELECT a.series, a.week, (b.week - a.week) / 604800 AS dx, b.mean_rating AS y
        FROM {table} a JOIN {table} b USING (series)),
    widths AS (
        SELECT series, week,
               CASE WHEN count(*) < 260 THEN 260 / count(*) * max(abs(dx)) ELSE list_sort(list(abs(dx)))[260] END AS h
        FROM pairs GROUP BY ALL),
    weighted AS (
        SELECT *, pow(1 - pow(abs(dx) / h, 3), 3) AS w FROM pairs JOIN widths USING (series, week) WHERE abs(dx) < h),
    fits AS (
        SELECT series, week,
               (sum(w * dx * dx) * sum(w * y) - sum(w * dx) * sum(w * dx * y))
                   / (sum(w) * sum(w * dx * dx) - pow(sum(w * dx), 2)) AS fit
        FROM weighted GROUP BY series, week HAVING count(*) > 1)
    SELECT p.*, coalesce(fit, mean_rating) AS trend FROM {table} p LEFT JOIN fits USING (series, week))"""


def model_ctes(table: str = "train", prefix: str = "", shrinkage: str = "5") -> str:
    """Build CTEs that fit the model to ``table``: mean, time_effects, movie_effects, user_effects and genre_effects."""
    return f"""{prefix}mean AS (SELECT count(*) AS n, avg(rating) AS mu FROM {table}),
{prefix}weekly AS (SELECT 0 AS series, week, count(*) AS n, avg(rating) AS mean_rating FROM {table} GROUP BY week),
{local_linear_trend_sql(f"{prefix}trended", f"{prefix}weekly")},
{prefix}time_effects AS (SELECT week, n, trend - (SELECT mu FROM {prefix}mean) AS effect FROM {prefix}trended),
{prefix}detrended AS (
    SELECT r.*, rating - (SELECT mu FROM {prefix}mean) - effect AS excess
    FROM {table} r JOIN {prefix}time_effects USING (week)),
{prefix}movie_effects AS (
    SELECT movie_id, count(*) AS n, sum(excess) / (count(*) + {shrinkage}) AS effect
    FROM {prefix}detrended GROUP BY movie_id),
{prefix}user_effects AS (
    SELECT user_id, count(*) AS n, sum(excess - m.effect) / (count(*) + {shrinkage}) AS effect
    FROM {prefix}detrended JOIN {prefix}movie_effects m USING (movie_id) GROUP BY user_id),
{prefix}genre_effects AS (
    SELECT user_id, genre, count(*) AS n, avg(excess - m.effect - u.effect) AS effect
    FROM {prefix}detrended JOIN {prefix}movie_effects m USING (movie_id) JOIN {prefix}user_effects u USING (user_id)
    JOIN bridge USING (movie_id) GROUP BY user_id, genre)"""


def terms_cte(cte_name: str, table: str) -> str:
    """Build a CTE that adds every model term and the unclamped intermediate predictions to ``table``."""
    return f"""{cte_name} AS (
    SELECT r.*, (SELECT mu FROM mean) AS mu,
           t.effect AS time_effect, m.effect AS movie_effect, u.effect AS user_effect,
           coalesce(g.effect, 0) AS genre_mean, coalesce(g.n, 0) AS n_genres_known,
           (SELECT mu FROM mean) + coalesce(t.effect, 0) AS pred_time,
           (SELECT mu FROM mean) + coalesce(t.effect, 0) + coalesce(m.effect, 0) + coalesce(u.effect, 0) AS pred_bias
    FROM {table} r
    LEFT JOIN time_effects t USING (week)
    LEFT JOIN movie_effects m USING (movie_id)
    LEFT JOIN user_effects u USING (user_id)
    LEFT JOIN (
        SELECT user_id, movie_id, count(*) AS n, avg(effect) AS effect
        FROM (SELECT DISTINCT user_id, movie_id FROM {table})
        JOIN bridge USING (movie_id) JOIN genre_effects USING (user_id, genre) GROUP BY user_id, movie_id
    ) g USING (user_id, movie_id))"""


def histogram_sql(table: str, group_col: str, same_range: str) -> str:
    """Build a query for a 30-bin histogram of ``x`` in ``table``, grouped by ``group_col``.

    ``same_range`` is the window specification that defines which rows share a bin range.
    """
    return f"""
SELECT {group_col}, CAST(bin AS INTEGER) AS bin, bin_low, bin_high,
       count(*) FILTER (CASE WHEN low = high THEN bin = 1
                             ELSE x > bin_low - 1e-9 AND (bin = 30 OR x <= bin_high - 1e-9) END) AS n_users
FROM (
    SELECT *, low + (bin - 1) * (high - low) / 30 AS bin_low, low + bin * (high - low) / 30 AS bin_high
    FROM (SELECT *, unnest(range(1, 31)) AS bin
          FROM (SELECT *, min(x) OVER ({same_range}) AS low, max(x) OVER ({same_range}) AS high FROM {table})))
GROUP BY ALL"""


def box_stats_sql(table: str, group_cols: str) -> str:
    """Build a query for box-plot statistics of ``x`` in ``table``, grouped by ``group_cols``."""
    is_inlier = (
        "x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-12 AND q3 + 1.5 * (q3 - q1) + 1e-12"
    )
    return f"""
SELECT {group_cols}, count(*) AS n, q1, median, q3, min(x) FILTER ({is_inlier}) AS whisker_low,
       max(x) FILTER ({is_inlier}) AS whisker_high, count(*) FILTER (NOT {is_inlier}) AS n_outliers
FROM {table} JOIN (
    SELECT {group_cols}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM {table} GROUP BY ALL) USING ({group_cols})
GROUP BY {group_cols}, q1, median, q3"""


MODEL = f"{TRAIN}, {BRIDGE}, {model_ctes()}"
PREDICTION = "greatest(1, least(5, pred_bias + genre_mean))"

RESIDUALS = f"""{MODEL}, {terms_cte("train_terms", "train")},
residuals AS (
    SELECT user_id, movie_id, rating, ts, least(5, pred_bias + genre_mean) AS prediction,
           round(pred_bias - rating, 9) AS bias_residual, round(prediction - rating, 9) AS residual
    FROM train_terms),
cells AS (SELECT user_id, movie_id, avg(residual) AS residual FROM residuals GROUP BY user_id, movie_id),
worst AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY side ORDER BY max_abs_residual DESC, id) AS INTEGER) AS place
    FROM (SELECT side, id, count(*) AS n, max(abs(residual)) AS max_abs_residual
          FROM (SELECT 'user' AS side, user_id AS id, residual FROM residuals
                UNION ALL SELECT 'movie', movie_id, residual FROM residuals)
          GROUP BY side, id)
    QUALIFY place <= CASE side WHEN 'user' THEN 6000 ELSE 1000 END),
block AS (
    SELECT * FROM cells
    WHERE user_id IN (SELECT id FROM worst WHERE side = 'user')
      AND movie_id IN (SELECT id FROM worst WHERE side = 'movie'))"""

SPLIT = """breaks AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM train),
stratified AS (
    SELECT *, CAST(greatest(1, (SELECT count(*) FROM breaks WHERE edge < rating)) AS INTEGER) AS stratum FROM train),
split AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('2:' || user_id || ':' || movie_id), ts, rating)
              <= (count(*) OVER (PARTITION BY stratum) + 4) // 5 AS drawn
    FROM stratified)"""

DRAWN_BY_ACTIVITY = """drawn_by_activity AS (
    SELECT user_id, CAST(count(*) AS INTEGER) AS n_drawn
    FROM (SELECT user_id FROM train ORDER BY md5('3:' || user_id || ':' || movie_id || ':' || ts) LIMIT 100)
    GROUP BY user_id)"""
