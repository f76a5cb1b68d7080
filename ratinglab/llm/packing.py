"""Pack documents into training sequences in Hilbert curve order, so similar documents share a context window.

Each document's tokens are hashed into a vector, which is projected to a few dimensions and mapped to a Hilbert index.
Documents are concatenated in that order and split at every multiple of the sequence length, so only the last sequence
has padding. The order and offsets come from a range-partitioned sort of keys and lengths only. Token IDs are computed
once and shuffled at most once, and the result does not depend on the partitioning.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import annotate
from ratinglab.llm.text import (
    binary_column,
    offsets_to_segment_ids,
    run_starts,
    hashes_to_slots,
)
from ratinglab.llm.tokenizing import ID_TYPE, Encoder
from ratinglab.matrix.arrays import splitmix_hash
from ratinglab.operators.ranking import with_row_numbers, with_running_totals
from ratinglab.sources.scratch import materialize

_TOKENIZED_SCHEMA = "ids binary, doc_tokens bigint, curve_key bigint"
_HASHED_DIMENSIONS = 4096
_SLICE_BYTES = 4 << 20
# Scaling a standard normal value by this factor makes its logistic transform approximately uniform.
_NORMAL_TO_LOGISTIC = 1.702


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Split (doc_id, text) documents into chunks that fill sequences of ``length`` tokens, one row per chunk.

    Each chunk has ``doc_id``, ``copy``, ``start`` (token offset in the document), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. ``tokenizer_file`` defaults
    to ``byte_bpe_50k.json`` under TOKENIZER_DIR and only needs to exist on the driver.

    Every document ends with ``end_id``, so a null or empty text is that single token. Long texts span many sequences.
    Ties on the Hilbert index are broken by ascending doc_id. Rows that share a doc_id are all packed, with a 1-based
    ``copy`` number. Sorting by copy number first keeps duplicates of a document apart. Rows with a null doc_id all get
    copy number 1. Other columns are ignored, and empty input gives empty output.
    """
    if length < 1 or not 1 <= dimensions <= 63:
        raise ValueError(
            "The length must be positive, and the dimensions from 1 to 63."
        )
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def init_task():
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        projection = np.random.default_rng(seed).standard_normal(
            (dimensions, _HASHED_DIMENSIONS)
        )
        return partial(
            _tokenize, tokenizer_broadcast.value["encoder"], end_id, projection
        )

    tokenized = annotate(
        docs.select("doc_id", "text"),
        init_task,
        _TOKENIZED_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )
    keyed_docs = tokenized.drop("text").withColumns(
        {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    materialized = materialize(keyed_docs, compression="zstd")
    docs_with_offsets = materialized.select("row", "doc_id", "doc_tokens", "ids").join(
        _compute_token_offsets(materialized.drop("ids")), "row"
    )
    sequence_id_expr = (
        f"explode(sequence(place div {length}, (place + doc_tokens - 1) div {length}))"
    )
    return (
        docs_with_offsets.withColumn("sequence_id", F.expr(sequence_id_expr))
        .withColumn("start", F.expr(f"greatest(sequence_id * {length} - place, 0)"))
        .withColumn(
            "length",
            F.expr(f"least((sequence_id + 1) * {length} - place, doc_tokens) - start"),
        )
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, start * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize})"
            ),
        )
        .withColumn("offset", F.expr(f"(place + start) % {length}"))
        .select(
            "doc_id",
            "copy",
            "start",
            "length",
            "ids",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def assemble_sequences(
    chunks: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length``, ``n_tokens`` before padding, and ``documents``.

    A sequence has at most ``length`` chunks, which bounds the size of each group.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    ).alias("pieces")
    concatenated_ids = F.expr(
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    )
    padded_ids = F.rpad(
        concatenated_ids,
        length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    documents = F.expr(
        "transform(pieces, piece -> struct(piece.doc_id, piece.start, piece.offset))"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", documents.alias("documents")
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of coordinates, which must be below ``2 ** bits`` (Skilling 2004)."""
    axes = coordinates.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflect = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflect)
            axes[0] ^= swap_mask | low_mask * reflect
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it as each bit is appended.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _tokenize(
    encoder: Encoder, end_id: int, projection: np.ndarray, texts: pa.Array
) -> list:
    ids, offsets = encoder(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    bits = min(63 // len(projection), 16)
    uniform = 1 / (
        1 + np.exp(-_NORMAL_TO_LOGISTIC * _project_documents(ids, offsets, projection))
    )
    keys = hilbert_keys(np.minimum(uniform * (1 << bits), (1 << bits) - 1), bits)
    return [binary_column(ids, offsets * ID_TYPE.itemsize), np.diff(offsets), keys]


def _project_documents(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project each document's unit vector, which holds the square roots of its hashed tokens' relative frequencies."""
    token_slots = hashes_to_slots(
        splitmix_hash(np.arange(ids.max() + 1)), _HASHED_DIMENSIONS
    )
    flat_indices = (
        offsets_to_segment_ids(offsets) * _HASHED_DIMENSIONS + token_slots[ids]
    )
    flat_indices = np.sort(
        flat_indices.astype(np.min_scalar_type(len(offsets) * _HASHED_DIMENSIONS))
    )
    group_starts = run_starts(flat_indices)
    doc_indices, slots = np.divmod(
        flat_indices[group_starts].astype(np.int64), _HASHED_DIMENSIONS
    )
    weights = np.sqrt(
        np.diff(group_starts, append=len(flat_indices)) / np.diff(offsets)[doc_indices]
    )
    return np.stack(
        [np.bincount(doc_indices, weights * axis[slots]) for axis in projection]
    )


def _compute_token_offsets(keys: DataFrame) -> DataFrame:
    """Return each row's copy number and global token offset."""
    sort_cols = ["curve_key", "doc_id", "digest", "row"]
    numbered = with_row_numbers(keys, sort_cols, "copy", by=["doc_id"]).withColumn(
        "copy", F.expr("nvl2(doc_id, copy, 1)")
    )
    totals = with_running_totals(
        materialize(numbered), ["copy", *sort_cols], "doc_tokens"
    )
    return materialize(
        totals.selectExpr("row", "copy", "running - doc_tokens AS place")
    )
