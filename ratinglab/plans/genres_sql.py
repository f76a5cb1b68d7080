"""Plain SQL definitions of the genre jobs."""

from ratinglab.plans.common_sql import BRIDGE, TRAIN, histogram_sql

GENRE_VOCABULARY = f"""WITH {BRIDGE}
SELECT genre, count(*) AS n_movies, count(*) FILTER (n_genres = 1) AS n_alone
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_genres FROM bridge SEMI JOIN ratings USING (movie_id))
GROUP BY genre"""

MOVIE_GENRE_BRIDGE = f"""WITH {BRIDGE}
SELECT movie_id, genre,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY list_position(string_split(genres, '|'), genre))
            AS INTEGER) AS place,
       CAST(count(*) OVER (PARTITION BY movie_id) AS INTEGER) AS n_genres
FROM bridge JOIN movies USING (movie_id)"""

GENRE_COLUMNS = """
SELECT movie_id, p[1] AS genre_1, p[2] AS genre_2, p[3] AS genre_3, p[4] AS genre_4, p[5] AS genre_5, p[6] AS genre_6,
       CAST(coalesce(len(p[7:]), 0) AS INTEGER) AS n_dropped, array_to_string(p[:6], '|') AS kept
FROM (SELECT movie_id, string_split(genres, '|') AS p FROM movies)"""

GENRE_RATING_STATS = f"""WITH {TRAIN}, {BRIDGE}
SELECT genre, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS sd_rating
FROM train JOIN bridge USING (movie_id) GROUP BY genre"""

USER_GENRE_MEANS = f"""WITH {TRAIN}, {BRIDGE}
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating,
       stddev_samp(avg(rating)) OVER (PARTITION BY user_id) AS spread
FROM train JOIN bridge USING (movie_id) GROUP BY user_id, genre"""

GENRE_MEAN_HISTOGRAM = f"""WITH {TRAIN}, {BRIDGE},
means AS (SELECT genre, avg(rating) AS x FROM train JOIN bridge USING (movie_id) GROUP BY user_id, genre)
{histogram_sql("means", "genre", same_range="")}"""

USER_GENRE_PIVOT = f"""WITH {TRAIN}
SELECT user_id, count(*) AS n,
       coalesce(avg(rating) FILTER (list_contains(labels, 'Drama')), 0) AS drama,
       coalesce(avg(rating) FILTER (list_contains(labels, 'Comedy')), 0) AS comedy,
       coalesce(avg(rating) FILTER (list_contains(labels, 'Thriller')), 0) AS thriller,
       coalesce(avg(rating) FILTER (list_contains(labels, 'Romance')), 0) AS romance
FROM train LEFT JOIN (SELECT movie_id, string_split(genres, '|') AS labels FROM movies) USING (movie_id)
GROUP BY user_id"""
