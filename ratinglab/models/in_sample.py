"""Fit user effects and add them to each user's ratings within the same partition.

Joining the fitted tables back to the ratings would take two more full shuffles, by movie and by user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratinglab.functions.genres import SEPARATOR

_INPUT_COLUMNS = ["leftover", "genre_text"]
_ADDED_COLUMNS_SCHEMA = (
    "user_effect double, genre_mean double, is_sole boolean, "
    "n bigint, genre_effects map<string, double>, genre_counts map<string, bigint>"
)


def with_user_terms(residuals: DataFrame, shrinkage: float) -> DataFrame:
    """Replace each rating's ``leftover`` and ``genre_text`` with its ``user_effect`` and ``genre_mean``.

    The input must be partitioned by user. One row per user also gets n, genre_effects and genre_counts, as in the
    ``users`` table; n is null on the other rows. ``is_sole`` flags (user, movie) pairs with exactly one rating.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fit_user_terms(batch, shrinkage) for batch in _rebatch_by_user(batches)
        )

    schema = f"{residuals.drop(*_INPUT_COLUMNS).schema.toNullable().toDDL()}, {_ADDED_COLUMNS_SCHEMA}"
    return residuals.sortWithinPartitions("user_id").mapInArrow(fit_partition, schema)


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by user so that no user spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        user_ids = batch["user_id"].to_numpy(zero_copy_only=False)
        if last_user_start := int(np.argmax(user_ids == user_ids[-1])):
            yield pa.concat_batches([*buffered, batch.slice(0, last_user_start)])
            buffered = []
        buffered.append(batch.slice(last_user_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _fit_user_terms(batch: pa.RecordBatch, shrinkage: float) -> pa.RecordBatch:
    user_ids, residuals = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("user_id", "leftover")
    )
    is_last = np.append(user_ids[1:] != user_ids[:-1], True)
    user_indices = np.cumsum(is_last) - is_last
    rating_counts = np.bincount(user_indices)
    user_effects = np.bincount(user_indices, residuals) / (rating_counts + shrinkage)

    # Explode each rating into one entry per genre of its movie, then group by (user, genre).
    genre_lists = pc.split_pattern(batch["genre_text"], SEPARATOR)
    row_indices = pc.list_parent_indices(genre_lists).to_numpy()
    encoded_genres = genre_lists.flatten().dictionary_encode()
    vocab_size = max(len(encoded_genres.dictionary), 1)
    keys = user_indices[row_indices] * vocab_size + encoded_genres.indices.to_numpy()
    group_keys, group_indices, genre_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    genre_effects = (
        np.bincount(group_indices, residuals[row_indices]) / genre_counts
        - user_effects[group_keys // vocab_size]
    )
    n_genres = np.bincount(row_indices, minlength=len(batch))

    offsets = np.append(
        0, np.searchsorted(group_keys, (user_indices + is_last) * vocab_size)
    ).astype(np.int32)
    genres = encoded_genres.dictionary.take(group_keys % vocab_size)
    added_columns = {
        "user_effect": user_effects[user_indices],
        "genre_mean": np.bincount(row_indices, genre_effects[group_indices], len(batch))
        / np.maximum(n_genres, 1),
        "is_sole": _is_unique_pair(
            user_indices, batch["movie_id"].to_numpy(zero_copy_only=False)
        ),
        "n": pa.array(rating_counts[user_indices], mask=~is_last),
        "genre_effects": pa.MapArray.from_arrays(offsets, genres, genre_effects),
        "genre_counts": pa.MapArray.from_arrays(offsets, genres, genre_counts),
    }
    return pa.record_batch(
        {name: batch[name] for name in batch.column_names if name not in _INPUT_COLUMNS}
        | added_columns
    )


def _is_unique_pair(user_indices: np.ndarray, movie_ids: np.ndarray) -> np.ndarray:
    pair_keys = (
        user_indices * len(movie_ids) + np.unique(movie_ids, return_inverse=True)[1]
    )
    _, pair_indices, counts = np.unique(
        pair_keys, return_inverse=True, return_counts=True
    )
    return counts[pair_indices] == 1
