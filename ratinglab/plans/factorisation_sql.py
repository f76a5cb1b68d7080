"""Plain SQL definitions of the residual matrix slices and column statistics."""

from ratinglab.plans.common_sql import RESIDUALS

WORST_RESIDUAL_BLOCK = f"""WITH {RESIDUALS}
SELECT user_id, movie_id, CAST(dense_rank() OVER (ORDER BY user_id) AS INTEGER) AS row_no,
       CAST(dense_rank() OVER (ORDER BY movie_id) AS INTEGER) AS col_no, residual
FROM block"""

RESIDUAL_SLICE_WIDE_LONG = f"""WITH {RESIDUALS}
SELECT user_id, movie_id, coalesce(residual, 0) AS residual
FROM (SELECT id AS user_id, unnest((SELECT list(id) FROM worst WHERE side = 'movie')) AS movie_id
      FROM worst WHERE side = 'user' AND place <= 100)
LEFT JOIN cells USING (user_id, movie_id)"""

RESIDUAL_COLUMN_SPREAD = f"""WITH {RESIDUALS},
sized AS (SELECT *, (SELECT count(DISTINCT user_id) FROM cells) AS height FROM cells),
centred AS (SELECT *, sum(residual) OVER (PARTITION BY movie_id) / height AS col_mean FROM sized)
SELECT *, avg(col_sd) OVER () AS mean_col_sd
FROM (SELECT movie_id, count(*) AS n_rated, col_mean,
             sqrt((sum(pow(residual - col_mean, 2)) + (height - count(*)) * pow(col_mean, 2)) / nullif(height - 1, 0))
                 AS col_sd
      FROM centred GROUP BY movie_id, col_mean, height)"""
