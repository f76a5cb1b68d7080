"""Shared classifier training utilities: corpus-level feature counts and size-bounded sampling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratinglab.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    bucket_count,
    reduce_by_bucket,
    sum_by_key,
    to_blocks,
)
from ratinglab.llm.frames import broadcast_if_small, text_or_empty
from ratinglab.llm.text import run_starts, hashes_to_slots, text_slices
from ratinglab.matrix.arrays import splitmix_hash
from ratinglab.session import create_local_table
from ratinglab.sources.scratch import materialize

# Maps a batch of texts to the text index and feature hash of each feature occurrence.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SUMMED_BYTES = 4 << 20
# Lower bound on the bytes of text per feature remaining after pre-aggregation within a slice.
_BYTES_PER_FEATURE = 16
# A text counts as long if it exceeds this fraction of the sample's character budget.
_LONG_TEXT_SHARE = 0.05


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document, dropping null labels and keeping the maximum of the rest."""
    return (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, text, label) for the documents that have a label."""
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(deduplicate_labels(labels)), "doc_id"
    )


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int,
    max_chars: int,
    balanced: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Draw a seeded sample of ``labelled_texts`` within ``max_docs`` and ``max_chars``, without truncating texts.

    One text per label is selected first. After that, texts that exceed the remaining budget are skipped and sampling
    continues. Long texts are considered last and must fit their label's quota, an equal share of the characters, so
    none can dominate the sample. If all of a label's texts exceed the quota, the shortest is selected and counted at
    the quota. This is the only way the sample can exceed ``max_chars``; a text longer than ``max_chars`` is never
    selected. With ``balanced``, each label gets an equal share of texts and characters, as far as its data allows.

    Only the ids and lengths of at most ``max_docs`` texts are collected, and only selected texts are shuffled.
    """
    lengths = docs.groupBy("doc_id").agg(
        F.sum(F.length(text_or_empty()) + 1).alias("chars")
    )
    eligible = materialize(
        lengths.where(F.col("chars") <= max_chars).join(
            deduplicate_labels(labels), "doc_id"
        )
    )
    shortest = F.min(
        F.when(F.col("chars") > 1, F.struct("chars", "doc_id", "label"))
    ).alias("shortest")
    label_stats = (
        eligible.groupBy("label").agg(F.count("*").alias("n"), shortest).collect()
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast(
        "double"
    )
    if balanced and label_stats:
        counts = F.create_map(
            *(
                F.lit(value).cast("bigint")
                for label, n, _ in label_stats
                for value in (label, n)
            )
        )
        sort_key *= counts[F.col("label")]
    pool = (
        eligible.orderBy(
            F.col("chars") > _LONG_TEXT_SHARE * max_chars, sort_key, "doc_id"
        )
        .limit(max_docs)
        .collect()
    )
    required = {label: row for label, _, row in label_stats if row}
    required |= {
        row.label: row
        for row in reversed(pool)
        if 1 < row.chars <= _LONG_TEXT_SHARE * max_chars
    }
    rows = _select_within_budget(
        [required[label] for label in sorted(required)], pool, max_chars, balanced
    )[:max_docs]
    selected = create_local_table(
        docs.sparkSession,
        ((row.doc_id, row.label) for row in rows),
        "doc_id bigint, label int",
    )
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(selected), "doc_id"
    )
    return materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
    )


def collect_in_order(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample or its features, without ``text``, in an order independent of partitioning."""
    table = (
        sample.withColumn("order", F.xxhash64("doc_id", "text")).drop("text").toArrow()
    )
    return table.sort_by("order").combine_chunks()


def count_features(
    examples: DataFrame, init_task: Callable[[], Featurizer], min_count: int = 1
) -> DataFrame:
    """Aggregate (text, label) rows to (feature, label, count), for features with a total of at least ``min_count``.

    Labels are non-negative integers. Counts are pre-aggregated before the shuffle to avoid skew from frequent features.
    The number of buckets scales with the input, so bucket size stays bounded.
    """
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(examples.sparkSession, n_bytes // _BYTES_PER_FEATURE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = init_task()
        for batch in text_slices(batches, _SUMMED_BYTES):
            parts = [
                (part["label"].to_numpy(), *featurize(part["text"]))
                for part in text_slices([batch])
            ]
            features = np.concatenate([hashes for _, _, hashes in parts]).astype(
                np.uint64, copy=False
            )
            labels = np.concatenate(
                [text_labels[text_ids] for text_labels, text_ids, _ in parts]
            ).astype(np.uint64)
            keys, counts = sum_by_key(
                [features, labels],
                [np.ones(len(labels), bool)],
                features ^ labels << 48,
            )
            yield to_blocks(
                hashes_to_slots(splitmix_hash(keys[0]), n_buckets), keys + counts
            )

    def merge_counts(_: int, columns: Columns) -> pa.RecordBatch:
        (features, labels), (counts,) = sum_by_key(
            columns[:2], columns[2:], splitmix_hash(columns[0]) + columns[1]
        )
        starts = run_starts(features)
        is_frequent = np.repeat(
            np.add.reduceat(counts, starts) >= min_count,
            np.diff(starts, append=len(counts)),
        )
        return pa.record_batch(
            [col[is_frequent].view(np.int64) for col in (features, labels, counts)],
            names=names,
        )

    names = ["feature", "label", "count"]
    blocks = examples.select("text", "label").mapInArrow(count_partition, BLOCK_SCHEMA)
    return reduce_by_bucket(
        blocks,
        n_buckets,
        3,
        merge_counts,
        ", ".join(f"{name} bigint" for name in names),
    )


def counts_by_class(counts: DataFrame) -> DataFrame:
    """Pivot the ``count_features`` output for labels 1 and 0 into (feature, positives, negatives)."""
    sums = [
        F.expr("sum(if(label = 1, count, 0)) AS positives"),
        F.expr("sum(if(label = 1, 0, count)) AS negatives"),
    ]
    return counts.groupBy("feature").agg(*sums)


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a collected list column."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _select_within_budget(
    required: list[Row], candidates: list[Row], max_chars: int, balanced: bool
) -> list[Row]:
    def is_long(row: Row) -> bool:
        return row.chars > _LONG_TEXT_SHARE * max_chars

    def interleave_key(row: Row) -> tuple[bool, int]:
        cumulative_chars[row.label] += row.chars
        return is_long(row), cumulative_chars[row.label] - row.chars

    quota = max_chars / max(len(required), 1)
    cumulative_chars = Counter()
    selected = {row.doc_id: row for row in required}
    used = Counter({r.label: min(r.chars, quota) for r in required})
    for row in sorted(candidates, key=interleave_key) if balanced else candidates:
        remaining = min(
            max_chars - used.total(),
            quota - used[row.label] if is_long(row) else max_chars,
        )
        if row.doc_id not in selected and row.chars <= remaining:
            selected[row.doc_id] = row
            used[row.label] += row.chars
    return list(selected.values())
