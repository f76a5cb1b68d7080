"""Distributed sort of n-gram byte strings and their counts, with roughly one n-gram per word of a corpus.

As individual Spark rows, the n-grams would be several times the size of the text, and sampling for range partitioning
would compute them twice. Instead, range boundaries are estimated up front from sampled text snippets, with enough
ranges that each fits in one task. Each text slice then emits one compressed block per range, in which adjacent sorted
n-grams share most of their bytes.

Above roughly 64 GB of text, a slice has too few n-grams per range to justify the block overhead, so they are shuffled
as rows using Spark's external sort. Neither this fallback nor the sampling affects the counts, only the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.blocks import bucket_count
from ratinglab.llm.text import (
    binary_column,
    lengths_to_offsets,
    text_slices,
    utf8_bytes,
)
from ratinglab.matrix.arrays import group_by_index

# Takes labels and texts and yields their distinct n-grams with counts, in byte order. Never yields an empty batch.
GramCounter = Callable[[pa.Array, pa.Array], Iterator[pa.RecordBatch]]
# Takes a contiguous chunk of the globally sorted n-grams and their counts, and returns n-grams with counts.
RangeReducer = Callable[[pa.Array, np.ndarray], pa.RecordBatch]

GRAMS_PER_BATCH = 1 << 16

_GRAMS = "gram binary, count bigint"
_BLOCKS = "part int, n_grams bigint, n_bytes bigint, data binary"
_SUMMED_BYTES = 4 << 20
_BYTES_PER_WORD = 4
_MOST_RANGES = 1 << 14
_SNIPPETS_PER_RANGE = 8
_SNIPPET_BYTES = 96


def reduce_sorted_grams(
    texts: DataFrame, count: GramCounter, reducer: RangeReducer
) -> DataFrame:
    """Count the n-grams in each slice of (label, text) rows, sort them globally and reduce each contiguous chunk.

    An n-gram appears once per slice that contains it, and chunk boundaries may fall anywhere. The result is empty if
    there are no n-grams.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SUMMED_BYTES):
            yield from count(batch["label"], batch["text"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (reducer(batch["gram"], batch["count"].to_numpy()) for batch in batches)

    def reduce_range(blocks: pa.Table) -> pa.Table:
        grams, counts = _from_blocks(blocks)
        chunks = np.split(
            pc.sort_indices(grams).to_numpy(),
            range(GRAMS_PER_BATCH, len(grams), GRAMS_PER_BATCH),
        )
        return pa.Table.from_batches(
            [reducer(grams.take(rows), counts[rows]) for rows in chunks]
        )

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = bucket_count(texts.sparkSession, n_bytes // _BYTES_PER_WORD)
    if n_ranges > _MOST_RANGES:
        sorted_grams = (
            texts.mapInArrow(count_batches, _GRAMS)
            .repartitionByRange("gram")
            .sortWithinPartitions("gram")
        )
        return sorted_grams.mapInArrow(reduce_rows, _GRAMS)
    bounds = _range_bounds(
        _sample_snippets(texts, n_bytes, n_ranges * _SNIPPETS_PER_RANGE),
        count,
        n_ranges,
    )
    blocks = texts.mapInArrow(
        lambda batches: (_to_blocks(grams, bounds) for grams in count_batches(batches)),
        _BLOCKS,
    )
    return group_by_index(blocks, "part", n_ranges).applyInArrow(reduce_range, _GRAMS)


def _sample_snippets(texts: DataFrame, n_bytes: int, n_samples: int) -> pa.Table:
    """Sample about ``n_samples`` text snippets, capped at twice that. Every byte is an equally likely start offset."""
    stride = n_bytes // n_samples + 1
    samples = texts.selectExpr(
        "label", "binary(text) AS content", f"bigint(rand(0) * {stride}) + 1 AS first"
    )
    starts_sql = f"explode(sequence(first, length(content), {stride})) AS start"
    samples = samples.where("first <= length(content)").selectExpr("*", starts_sql)
    snippet_sql = f"make_valid_utf8(string(substring(content, int(start), {_SNIPPET_BYTES}))) AS text"
    return samples.selectExpr("label", snippet_sql).limit(2 * n_samples).toArrow()


def _range_bounds(snippets: pa.Table, count: GramCounter, n_ranges: int) -> pa.Array:
    """Return the lower bound of every range except the first, chosen to split the sampled n-grams evenly."""
    slices = (
        text_slices(snippets.combine_chunks().to_batches(), _SUMMED_BYTES)
        if snippets.num_rows
        else ()
    )
    sampled_grams = [
        grams["gram"]
        for batch in slices
        for grams in count(batch["label"], batch["text"])
    ]
    grams = pa.concat_arrays([pa.array([b""]), *sampled_grams]).sort()
    return grams.take(np.arange(1, n_ranges) * len(grams) // n_ranges)


def _to_blocks(batch: pa.RecordBatch, bounds: pa.Array) -> pa.RecordBatch:
    """Encode sorted n-grams as one compressed block of lengths, counts and bytes per non-empty range."""
    content, offsets = utf8_bytes(batch["gram"])
    lengths = np.diff(offsets).astype("<u4")
    counts = batch["count"].to_numpy().astype("<u4")
    range_offsets = np.concatenate(
        [[0], _search_sorted(batch["gram"], bounds), [len(batch)]]
    )
    range_ids = np.flatnonzero(np.diff(range_offsets))
    codec = pa.Codec("zstd", 1)
    spans = zip(range_offsets[range_ids], range_offsets[range_ids + 1])
    uncompressed = [
        b"".join([lengths[a:b], counts[a:b], content[offsets[a] : offsets[b]]])
        for a, b in spans
    ]
    return pa.record_batch(
        {
            "part": range_ids.astype(np.int32),
            "n_grams": np.diff(range_offsets)[range_ids],
            "n_bytes": list(map(len, uncompressed)),
            "data": [codec.compress(block, asbytes=True) for block in uncompressed],
        }
    )


def _from_blocks(blocks: pa.Table) -> tuple[pa.Array, np.ndarray]:
    codec = pa.Codec("zstd")
    headers = []
    contents = []
    for n_grams, n_bytes, data in zip(
        blocks["n_grams"].to_pylist(), blocks["n_bytes"].to_pylist(), blocks["data"]
    ):
        uncompressed = codec.decompress(data.as_buffer(), n_bytes)
        headers.append(
            np.frombuffer(uncompressed, "<u4", 2 * n_grams).reshape(2, n_grams)
        )
        contents.append(
            np.frombuffer(uncompressed, np.uint8, offset=headers[-1].nbytes)
        )
    lengths, counts = np.hstack(headers).astype(np.int64)
    return binary_column(np.concatenate(contents), lengths_to_offsets(lengths)), counts


def _search_sorted(sorted_array: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each value's leftmost insertion index in ``sorted_array`` using a vectorized binary search."""
    indices = np.zeros(len(values), np.int64)
    for bit in reversed(range(len(sorted_array).bit_length())):
        probes = np.minimum(indices + (1 << bit), len(sorted_array))
        indices = np.where(
            pc.less(sorted_array.take(probes - 1), values).to_numpy(
                zero_copy_only=False
            ),
            probes,
            indices,
        )
    return indices
