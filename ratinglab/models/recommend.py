"""Exact top-N unrated movies per user under the additive model, without scoring every movie.

A mean of genre effects never exceeds their maximum. A movie's score is therefore bounded by the user's baseline, plus
the movie effect, plus the user's effect for one of its genres (0 if the user has none for them). Movies are indexed
in ranked lists (the ``shelf`` column), one per genre and one global, each sorted by movie effect. The lists are
scanned page by page for each user, stopping once the upper bound shows that no remaining movie in a list can enter
the top N (the threshold algorithm; Fagin, Lotem and Naor 2001). Page sizes grow geometrically, so even a user who has
rated most movies needs only a few pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.genres import known_effects_sql, mean_or_zero_sql
from ratinglab.functions.numeric import round_for_ranking, zero_if_missing
from ratinglab.models.additive import RatingModel
from ratinglab.operators.joins import lookup, prefilter_by_keys
from ratinglab.operators.ranking import with_row_numbers, top_rows_per_group
from ratinglab.operators.sizing import fits_broadcast, estimate_task_count
from ratinglab.session import concurrently, get_shuffle_partitions
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import materialize, materialize_all

_COMMON_SHELF = "''"
_PAGE_GROWTH = 16
_POSITIONS_PER_ROW = 1024
# Number of candidates a task can rank in memory, assuming the worst case of one candidate per position.
_POSITIONS_PER_TASK = 4_000_000
_MOST_TASKS = 1 << 16
# Movie effects within this tolerance may round to the same score.
_TIE_WIDTH = 2e-9


def recommend(
    model: RatingModel, users: DataFrame, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Recommend the model's top ``n`` unrated movies for each distinct ``user_id`` in ``users``.

    Returns user_id, place, movie_id and ``score``, the unclamped prediction without the time effect. Ties go to the
    smaller movie_id. ``ratings`` is scanned once per page, and only ratings of that page's movies are shuffled.
    """
    users = users.select("user_id").dropna().distinct()
    list_entries = model.movies.where("movie_effect IS NOT NULL").selectExpr(
        "movie_id",
        "movie_effect",
        "genres AS movie_genres",
        f"explode(array_append(nvl(genres, array()), {_COMMON_SHELF})) AS shelf",
    )
    user_effects = users.join(
        prefilter_by_keys(model.users, users, "user_id"), "user_id", "left"
    )
    baseline = model.trend.mean_column + zero_if_missing("user_effect")
    shelves, profiles = concurrently(
        users.sparkSession,
        lambda: materialize(
            with_row_numbers(
                list_entries,
                [F.desc("movie_effect"), "movie_id"],
                "position",
                by=["shelf"],
            )
        ),
        lambda: materialize(
            user_effects.select("user_id", baseline.alias("level"), "genre_effects")
        ),
    )
    # A reader is the scan state of a (user, list) pair: the genre bonus and the score threshold a movie must reach.
    bonus_sql = f"explode(map_concat(nvl(genre_effects, map()), map({_COMMON_SHELF}, 0D))) AS (shelf, bonus)"
    readers = profiles.selectExpr(
        "user_id", "level", bonus_sql, "double('-inf') AS to_beat"
    )
    finished = []
    partial_top_n = None
    order = [F.desc("score"), "movie_id"]
    first, last, n_readers = 1, n + 2, readers.count()
    while True:
        # Split large pages across tasks by chunk offset (``opening``). Only each chunk's top N is shuffled further.
        partition_keys = (
            ["user_id", "opening"]
            if last - first >= _POSITIONS_PER_ROW
            else ["user_id"]
        )
        n_tasks = _choose_task_count(readers, n_readers * (last - first + 1))
        candidates = _read_page(
            readers,
            profiles.drop("level"),
            shelves,
            first,
            last,
            partition_keys,
            n_tasks,
        )
        seen = (
            _get_rated_pairs_on_page(
                ratings.select(*PAIR_KEYS), readers, shelves, first, last
            )
            .select(*partition_keys, "movie_id")
            .distinct()
        )
        ranked = top_rows_per_group(
            _exclude_seen_candidates(
                candidates, seen.repartition(n_tasks, *partition_keys)
            ),
            partition_keys,
            order,
            n,
        )
        if partial_top_n is not None or "opening" in partition_keys:
            ranked = ranked.select(*PAIR_KEYS, "score")
            ranked = (
                ranked if partial_top_n is None else ranked.union(partial_top_n)
            ).repartition(n_tasks, "user_id")
            ranked = top_rows_per_group(
                ranked.dropDuplicates(PAIR_KEYS), ["user_id"], order, n
            )
        top_n, upper_bounds = materialize_all(
            ranked, _get_remaining_upper_bounds(shelves, last)
        )
        readers = materialize(
            _filter_unfinished_users(
                readers, top_n.where(F.col("place") == n), upper_bounds
            )
        )
        if not (n_readers := readers.count()):
            return reduce(DataFrame.union, finished, top_n).select(
                "user_id", "place", "movie_id", "score"
            )
        active_users = materialize(readers.select("user_id").distinct())
        finished.append(lookup(top_n, active_users, "user_id", "left_anti"))
        partial_top_n = lookup(
            top_n.drop("place"), active_users, "user_id", "left_semi"
        )
        first, last = last + 1, last * _PAGE_GROWTH


def _choose_task_count(readers: DataFrame, n_positions: int = 0) -> int:
    spark = readers.sparkSession
    # With fewer partitions, Spark would repartition the join to its own count, forcing another shuffle of candidates.
    min_tasks = max(
        estimate_task_count(readers) or spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    return max(
        min_tasks, min(math.ceil(n_positions / _POSITIONS_PER_TASK), _MOST_TASKS)
    )


def _read_page(
    readers: DataFrame,
    tastes: DataFrame,
    shelves: DataFrame,
    first: int,
    last: int,
    share: Sequence[str] = ("user_id",),
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the movies at the given positions that meet a reader's score threshold, partitioned by ``share``."""
    page = shelves.where(F.col("position").between(first, last))
    page = page if fits_broadcast(page) else materialize(page)
    n_tasks = n_tasks or _choose_task_count(readers)
    # Genre effects are shuffled once per user, not once per list, unless the page has to be split across tasks.
    chunks = readers.repartition(n_tasks, "user_id").join(
        tastes.repartition(n_tasks, "user_id"), "user_id"
    )
    chunks = chunks.selectExpr(
        "*", f"explode(sequence({first}L, {last}L, {_POSITIONS_PER_ROW}L)) AS opening"
    )
    if "opening" in share:
        chunks = chunks.repartition(n_tasks, *share)
    positions_sql = f"explode(sequence(opening, least(opening + {_POSITIONS_PER_ROW - 1}, {last}L))) AS position"
    positions = chunks.selectExpr("*", positions_sql)
    score = round_for_ranking(
        F.expr(f"level + movie_effect + {mean_or_zero_sql('known_effects')}")
    )
    # A plain filter would be pushed down into the join and compute the score twice.
    qualifying_scores = F.filter(F.array(score), lambda x: x >= F.col("to_beat"))
    return (
        lookup(positions, page, ["shelf", "position"], "inner")
        .where(f"level + movie_effect + bonus >= to_beat - {_TIE_WIDTH}")
        .selectExpr("*", f"{known_effects_sql()} AS known_effects")
        .select(*share, "movie_id", F.explode(qualifying_scores).alias("score"))
    )


def _get_rated_pairs_on_page(
    rated_pairs: DataFrame,
    readers: DataFrame,
    shelves: DataFrame,
    first: int,
    last: int,
) -> DataFrame:
    """Return active users' rated pairs on the page, with their chunk offset. May include a few from other users."""
    offset_sql = f"position - (position - {first}) % {_POSITIONS_PER_ROW} AS opening"
    page = materialize(
        shelves.where(F.col("position").between(first, last))
        .selectExpr("movie_id", offset_sql)
        .distinct()
    )
    prefiltered = prefilter_by_keys(
        prefilter_by_keys(rated_pairs, page, "movie_id"), readers, "user_id"
    )
    return lookup(prefiltered, page, "movie_id", "inner", probe=rated_pairs)


def _exclude_seen_candidates(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate candidates and drop those in ``seen``. Unlike an anti join, this keeps their common partitioning."""
    grouped = candidates.unionByName(seen, allowMissingColumns=True).groupBy(
        *seen.columns
    )
    merged = grouped.agg(
        F.expr("max(score) AS score"), F.expr("count(score) = count(*) AS is_new")
    )
    return merged.where("is_new").drop("is_new")


def _get_remaining_upper_bounds(shelves: DataFrame, last: int) -> DataFrame:
    """For each list with unscanned movies, return their highest effect and the smallest id that could tie with it."""
    next_effects = shelves.where(F.col("position") == last + 1).selectExpr(
        "shelf", "movie_effect AS next_effect"
    )
    next_effects = (
        next_effects if fits_broadcast(next_effects) else materialize(next_effects)
    )
    remaining = lookup(
        shelves.where(F.col("position") > last), next_effects, "shelf", "inner"
    )
    tied = remaining.where(f"movie_effect >= next_effect - {_TIE_WIDTH}")
    return tied.groupBy("shelf", "next_effect").agg(F.expr("min(movie_id) AS next_id"))


def _filter_unfinished_users(
    readers: DataFrame, nth_ranked: DataFrame, upper_bounds: DataFrame
) -> DataFrame:
    """Keep the readers whose list has an unscanned movie that could still enter the user's top N."""
    bound = round_for_ranking(F.expr("level + next_effect + bonus"))
    return (
        lookup(readers, upper_bounds, "shelf", "inner")
        .join(nth_ranked.select(*PAIR_KEYS, "score"), "user_id", "left")
        .withColumns({"to_beat": F.coalesce("score", "to_beat"), "bound": bound})
        .where("bound > to_beat OR bound = to_beat AND next_id < movie_id")
        .select(*readers.columns)
    )
