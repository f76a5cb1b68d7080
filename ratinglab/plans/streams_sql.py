"""Plain SQL definitions of the final results of the streaming jobs."""

from ratinglab.plans.common_sql import (
    EVENTS,
    MODEL,
    PREDICTION,
    REQUESTS,
    TRAIN,
    terms_cte,
)

STREAM_CLEAN_FEED = f"""WITH {EVENTS}
SELECT event_id, user_id, movie_id, rating, ts, make_timestamp(epoch_us(received_at)) AS received_at, title, genres
FROM feed_events LEFT JOIN movies USING (movie_id)"""

STREAM_WEEKLY_MEANS = f"""WITH {TRAIN}, {EVENTS}
SELECT week, count(*) AS n, avg(rating) AS mean_rating, avg(rating) - (SELECT avg(rating) FROM train) AS raw_effect
FROM feed_events GROUP BY week"""

STREAM_SCORE_REQUESTS = f"""WITH {MODEL}, {REQUESTS}, {terms_cte("scored", "requests")}
SELECT request_id, user_id, movie_id, {PREDICTION} AS prediction FROM scored"""

STREAM_MODEL_ERROR = f"""WITH {MODEL}, {EVENTS}, {terms_cte("scored", "feed_events")}
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS n,
       count(*) FILTER (user_effect IS NULL) AS n_new_user, sqrt(avg(pow({PREDICTION} - rating, 2))) AS rmse,
       avg({PREDICTION} - rating) AS mean_error, sqrt(avg(pow(mu - rating, 2))) AS rmse_mean_only
FROM scored GROUP BY 1"""

STREAM_USER_EFFECTS = f"""WITH {MODEL}, {EVENTS},
combined AS (
    SELECT *, false AS is_event FROM train
    UNION ALL SELECT user_id, movie_id, rating, ts, week, true FROM feed_events),
{terms_cte("scored", "combined")}
SELECT user_id, count(*) FILTER (NOT is_event) AS n_train, count(*) FILTER (is_event) AS n_feed,
       sum(rating - pred_time - coalesce(movie_effect, 0)) / (count(*) + 5) AS user_effect
FROM scored GROUP BY user_id HAVING bool_or(is_event)"""
