"""Count each text's shingles that occur in other texts, as an upper bound on its overlap with any of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratinglab.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    bucket_count,
    reduce_by_bucket,
    sum_by_key,
    to_blocks,
)
from ratinglab.llm.shingles import Similarity
from ratinglab.llm.text import run_starts, hashes_to_slots, text_slices
from ratinglab.matrix.arrays import splitmix_hash

# Shared shingles are counted separately by frequency class: 2-3, 4-15, and 16 or more occurrences.
FREQUENCY_CLASSES = ("n_rare", "n_uncommon", "n_common")
_UNCOMMON, _COMMON = 4, 16
_SLICE_BYTES = 4 << 20


def count_shared_shingles(
    texts: DataFrame, similarity: Similarity, n_shingles: int
) -> DataFrame:
    """Count each id's shingles shared with other components, for rows (id, component, text) totalling ``n_shingles``.

    A shingle has the same frequency class in every text, so within each class the overlap of two texts from different
    components is at most the smaller of their counts. Counts may be too high but never too low: only a hash's bucket
    and 32 of its bits are shuffled, and a common shingle always counts as shared. Ids that share nothing get no row.
    """
    n_buckets = bucket_count(texts.sparkSession, n_shingles)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            hashes, offsets = similarity.hashed_sets(batch["text"])
            ids, components = (
                np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("id", "component")
            )
            # A shingle that is common within this slice is already classified, so salt it to avoid skewing its bucket.
            # One occurrence stays unsalted to mark the shingle as common for occurrences from other slices.
            order = np.argsort(hashes)
            starts = run_starts(hashes[order])
            counts = np.diff(starts, append=len(hashes))
            locally_common = np.zeros(len(hashes), bool)
            locally_common[order[np.repeat(counts >= _COMMON, counts)]] = True
            keys = hashes.copy()
            unsalted_indices = order[starts[counts >= _COMMON]]
            keys[locally_common] = splitmix_hash(
                hashes[locally_common],
                ids[locally_common],
                np.flatnonzero(locally_common),
            )
            keys[unsalted_indices] = hashes[unsalted_indices]
            fingerprints = (keys == hashes) * hashes.astype(np.uint32)
            # XOR-encode the component against the id, so that it takes no space when the two are equal.
            yield to_blocks(
                hashes_to_slots(keys, n_buckets),
                [fingerprints, ids, ids ^ components, locally_common],
            )

    def classify_shingles(_: int, columns: Columns) -> pa.RecordBatch:
        order = np.argsort(columns[0])
        fingerprints, ids, encoded_components, locally_common = (
            column[order] for column in columns
        )
        starts = run_starts(fingerprints)
        components = ids ^ encoded_components
        counts = np.diff(starts, append=len(ids))
        is_common = (np.maximum.reduceat(locally_common, starts) > 0) | (
            counts >= _COMMON
        )
        is_shared = is_common | (
            np.minimum.reduceat(components, starts)
            != np.maximum.reduceat(components, starts)
        )
        classes = np.repeat(
            np.where(is_common, 2, counts >= _UNCOMMON)[is_shared], counts[is_shared]
        )
        ids = ids[np.repeat(is_shared, counts)]
        (ids,), sums = sum_by_key(
            [ids], [classes == class_id for class_id in range(3)], ids
        )
        return to_blocks(hashes_to_slots(splitmix_hash(ids), n_buckets), [ids, *sums])

    def merge_partial_sums(_: int, columns: Columns) -> pa.RecordBatch:
        ids, sums = sum_by_key(columns[:1], columns[1:], columns[0])
        return pa.record_batch(
            [column.view(np.int64) for column in ids + sums],
            names=["id", *FREQUENCY_CLASSES],
        )

    partial_sums = reduce_by_bucket(
        texts.mapInArrow(partition_shingles, BLOCK_SCHEMA),
        n_buckets,
        4,
        classify_shingles,
        BLOCK_SCHEMA,
    )
    schema = ", ".join(f"{name} bigint" for name in ("id", *FREQUENCY_CLASSES))
    return reduce_by_bucket(partial_sums, n_buckets, 4, merge_partial_sums, schema)
