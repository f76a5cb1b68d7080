"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998) for ranking texts by perplexity.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.

Counting takes one shuffle for the vocabulary and one per order, from highest to lowest. Every shuffle is keyed by the
hash of the full n-gram and pre-aggregated map-side, so frequent n-grams and contexts do not cause skew. Each reduced
shard is written as a sorted hash array and emits two updates to the next lower order: each n-gram increments its
suffix's continuation count and adds its count to its prefix's context statistics. Each order's shards are merged into a
fixed number of files that are memory-mapped for scoring, which needs no shuffle and no extra steps for a larger model.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    bucket_count,
    reduce_by_bucket,
    sum_in_order,
    to_blocks,
)
from ratinglab.llm.frames import annotate, text_or_empty
from ratinglab.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    is_mounted,
    read_file,
    sort_keys,
    write_file_atomically,
)
from ratinglab.llm.text import (
    factorize_values,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
    split_on_whitespace,
    text_slices,
)
from ratinglab.matrix.arrays import splitmix_hash
from ratinglab.sources.folders import list_child_names, create_folder, resolve_path
from ratinglab.sources.scratch import new_folder

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"
# Large slices improve pre-aggregation before a shuffle and amortize file access over more lookups.
_SLICE_BYTES = 4 << 20
# Used to size the vocabulary shuffle: a slice of prose has less than one distinct word per this many bytes.
_BYTES_PER_DISTINCT_WORD = 32
# Token IDs: 0 is the unknown token, 1 is the start token, and the vocabulary follows.
_START, _FIRST_WORD = 1, 2
_END_HASH = 0
# Per n-gram: its adjusted count, then its context statistics (total successor count, successors with count 1, 2, 3+).
_N_STATISTICS = 5
# Discounts for counts 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """Storage location and metadata of a fitted n-gram model."""

    folder: str
    order: int
    file_bits: int
    vocabulary_bits: int
    ngram_bits: int = 0
    n_tokens: int = 0
    n_words: int = 0
    discounts: tuple[tuple[float, float, float], ...] = ()
    empty_context: tuple[int, int, int, int] = (0, 0, 0, 0)

    @property
    def vocabulary(self) -> HashArrays:
        """Return the table that maps each token to its ID and raw count."""
        return HashArrays(
            "vocabulary",
            self.vocabulary_bits,
            n_values=2,
            stored_bits=64,
            file_bits=self.file_bits,
        )

    def ngrams(self, n: int) -> HashArrays:
        """Return the statistics table for n-grams of order ``n``."""
        n_values = 1 if n == self.order else _N_STATISTICS
        return HashArrays(
            f"{n}-grams", self.ngram_bits, n_values, file_bits=self.file_bits
        )


def fit_ngram_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, max_files: int = 128
) -> NgramModel:
    """Count all n-grams in ``text`` without pruning and write the model to a new or empty ``folder``.

    The folder defaults to one under ``spark.checkpoint.dir``. A null or empty text is a single end token, and duplicate
    rows are counted each time. A model fitted on empty input has only the unknown token, with probability 1.

    The vocabulary and each order use at most ``max_files`` files. Fewer files make lookups cheaper; more files increase
    parallelism when merging a very large model. The setting does not affect scores.
    """
    if order < 1 or max_files < 1:
        raise ValueError("The order and the number of files must be at least 1.")
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "ngram-model")
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    texts = docs.select(text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    vocabulary_bits = (
        bucket_count(spark, n_bytes // _BYTES_PER_DISTINCT_WORD) - 1
    ).bit_length()
    model = NgramModel(
        create_folder(spark, folder), order, max_files.bit_length() - 1, vocabulary_bits
    )
    n_tokens, n_words = _store_vocabulary(texts, model)
    _merge_shards(spark, model.folder, [model.vocabulary])
    ngram_bits = (bucket_count(spark, n_tokens) - 1).bit_length()
    model = replace(model, n_tokens=n_tokens, n_words=n_words, ngram_bits=ngram_bits)
    _store_ngrams(texts, model)
    _merge_shards(spark, model.folder, [model.ngrams(n) for n in range(1, order + 1)])
    model = _with_discounts(spark, model)
    write_file_atomically(
        f"{model.folder}/model.json", [json.dumps(asdict(model)).encode()]
    )
    return model


def load_ngram_model(folder: str) -> NgramModel:
    """Load a model written by ``fit_ngram_model``. Fails if the fit did not complete."""
    return NgramModel(
        **json.loads(read_file(f"{folder}/model.json")) | {"folder": folder}
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    pseudo_count: float = 0.1,
    copy_up_to: int = 32 << 30,
) -> DataFrame:
    """Add ``score`` (log10 probability), ``perplexity``, ``n_tokens`` and ``n_known``, computed over each full text.

    ``unigram_score`` is a baseline: the log10 probability from raw token counts smoothed by adding ``pseudo_count``.
    A null or empty text is a single end token, duplicate rows get equal scores, and empty input gives empty output.

    Workers memory-map a model in a mounted folder directly. A model of at most ``copy_up_to`` bytes on HDFS or an
    object store is copied once per executor with ``addFile`` and memory-mapped locally. A larger one is read shard by
    shard for every slice of text, which is much slower, so prefer mounting its folder.
    """
    spark = docs.sparkSession
    filesystem, model_path = resolve_path(spark, model.folder)
    use_local_copy = (
        not is_mounted(model.folder)
        and filesystem.getContentSummary(model_path).getLength() <= copy_up_to
    )
    if use_local_copy:
        spark.sparkContext.addFile(model.folder, recursive=True)

    def init_task():
        folder = (
            SparkFiles.get(PurePosixPath(model.folder).name)
            if use_local_copy
            else model.folder
        )
        tables = [
            model.vocabulary,
            *(model.ngrams(n) for n in range(1, model.order + 1)),
        ]
        return partial(
            _score,
            model,
            [MappedArrays(table, folder) for table in tables],
            pseudo_count,
        )

    return annotate(docs, init_task, _SCORE_SCHEMA, slice_bytes=_SLICE_BYTES)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    hashes, lengths = [], []
    for rows in slice_bounds(texts):
        words = split_on_whitespace(texts[rows])
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END_HASH))
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _pad_with_start_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text; return the padded IDs and the original tokens' new positions."""
    positions = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded = np.full(positions[-1] + 1, _START, np.uint64)
    padded[positions] = token_ids
    return padded, positions


def _store_vocabulary(texts: DataFrame, model: NgramModel) -> tuple[int, int]:
    """Write each token's ID and count, and return the total and distinct token counts."""
    table = model.vocabulary

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 * _SLICE_BYTES):
            hashes, counts = np.unique(
                _hash_tokens(batch["text"])[0], return_counts=True
            )
            yield to_blocks(table.shard_of(hashes), [hashes, counts])

    def write_shard(shard: int, columns: Columns) -> pa.RecordBatch:
        (hashes,), (counts,) = sum_in_order(
            columns[:1], columns[1:], sort_keys(columns[0])[0]
        )
        # Assign small IDs to frequent tokens to reduce the size of the n-gram shuffles.
        ranks = np.empty(len(hashes), np.uint64)
        ranks[np.argsort(~counts, kind="stable")] = np.arange(len(hashes))
        table.write(
            model.folder,
            shard,
            hashes,
            [_FIRST_WORD + ranks * table.n_shards + shard, counts],
        )
        return pa.record_batch({"tokens": [int(counts.sum())], "words": [len(hashes)]})

    sizes = reduce_by_bucket(
        texts.mapInArrow(count_tokens, BLOCK_SCHEMA),
        table.n_shards,
        2,
        write_shard,
        "tokens bigint, words bigint",
    )
    return tuple(sizes.agg(F.sum("tokens"), F.sum("words")).first())


def _store_ngrams(texts: DataFrame, model: NgramModel) -> None:
    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = MappedArrays(model.vocabulary, model.folder)
        for batch in text_slices(batches, _SLICE_BYTES):
            hashes, offsets = _hash_tokens(batch["text"])
            padded, positions = _pad_with_start_tokens(
                vocabulary.look_up_repeated(hashes)[:, 0], offsets, model.order
            )
            words = [padded[positions - lag] for lag in reversed(range(model.order))]
            yield _to_shard_blocks(model, words, [np.ones(len(positions), bool)])

    blocks = texts.mapInArrow(count_highest_order, BLOCK_SCHEMA)
    for n in range(model.order, 0, -1):
        table = model.ngrams(n)
        blocks = reduce_by_bucket(
            blocks,
            table.n_shards,
            n + table.n_values,
            partial(_finish_shard, model, n),
            BLOCK_SCHEMA,
        )
    blocks.write.format("noop").mode("append").save()


def _to_shard_blocks(
    model: NgramModel, words: Columns, values: Columns
) -> pa.RecordBatch:
    words, values = sum_in_order(
        words, values, sort_keys(words[0] << 20 | splitmix_hash(*words) >> 44)[0]
    )
    return to_blocks(
        model.ngrams(len(words)).shard_of(splitmix_hash(*words)), [*words, *values]
    )


def _finish_shard(
    model: NgramModel, n: int, shard: int, columns: Columns
) -> pa.RecordBatch:
    """Aggregate and write one n-gram shard, and return the suffix and prefix updates for the next lower order."""
    words, values = sum_in_order(
        columns[:n], columns[n:], sort_keys(splitmix_hash(*columns[:n]))[0]
    )
    if n == 1:
        model.ngrams(n).write(model.folder, shard, splitmix_hash(*words), values)
        return to_blocks(words[0][:0], [words[0][:0]])
    # An n-gram with two start tokens is padding: it only carries the raw count of a shorter n-gram that starts a text.
    is_valid = words[1] != _START
    model.ngrams(n).write(
        model.folder,
        shard,
        splitmix_hash(*words)[is_valid],
        [value[is_valid] for value in values],
    )
    is_observed = values[0] > 0
    words, count, is_valid = (
        [word[is_observed] for word in words],
        values[0][is_observed],
        is_valid[is_observed],
    )
    successor_counts = count[is_valid]
    zeros = np.zeros(len(count), bool)
    suffixes = _to_shard_blocks(model, words[1:], [np.where(is_valid, 1, count)])
    context_stats = [
        zeros[is_valid],
        successor_counts,
        successor_counts == 1,
        successor_counts == 2,
        successor_counts >= 3,
    ]
    return pa.concat_batches(
        [
            suffixes,
            _to_shard_blocks(
                model, [word[is_valid] for word in words[:-1]], context_stats
            ),
        ]
    )


def _merge_shards(spark: SparkSession, folder: str, tables: list[HashArrays]) -> None:
    """Merge shards into their output files, using one task per multi-shard file."""
    files = [
        (table, file)
        for table in tables
        if table.shards_per_file > 1
        for file in range(table.n_files)
    ]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, file in (files[index] for index in batch["id"].to_pylist()):
                table.merge(folder, file)
            yield batch

    if files:
        merged = spark.range(len(files), numPartitions=len(files)).mapInArrow(
            merge, "id bigint"
        )
        merged.write.format("noop").mode("append").save()


def _with_discounts(spark: SparkSession, model: NgramModel) -> NgramModel:
    """Estimate each order's discounts from the number of n-grams with counts 1, 2, 3 and 4."""

    def read_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for n in range(1, model.order + 1):
                values, entries = MappedArrays(
                    model.ngrams(n), model.folder
                ).values_of_shard(shard)
                counts = values[:, 0].astype(np.int64)
                yield pa.record_batch(
                    {"n": np.full(len(counts), n), "count": counts, "entries": entries}
                )

    shard_counts = spark.range(1 << model.ngram_bits).mapInArrow(
        read_counts, "n bigint, count bigint, entries bigint"
    )
    histogram = shard_counts.groupBy("n", F.least("count", F.lit(5))).agg(
        F.sum("entries"), F.expr("sum(count * entries)")
    )
    entries, totals = np.zeros((2, model.order, 6), np.int64)
    for n, count, n_entries, total in histogram.collect():
        entries[n - 1, count], totals[n - 1, count] = n_entries, total
    empty_context = (
        totals[0].sum(),
        entries[0, 1],
        entries[0, 2],
        entries[0, 3:].sum(),
    )
    discounts = tuple(
        _estimate_discounts(*counts_of_counts[1:5].tolist())
        for counts_of_counts in entries
    )
    return replace(
        model, discounts=discounts, empty_context=tuple(map(int, empty_context))
    )


def _estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _score(
    model: NgramModel, tables: list[MappedArrays], pseudo_count: float, texts: pa.Array
) -> list[np.ndarray]:
    hashes, offsets = _hash_tokens(texts)
    # Compute unigram values once per distinct token, with the start token appended last.
    unique_indices, inverse = factorize_values(hashes)
    token_ids, raw_counts = tables[0].look_up(hashes[unique_indices]).T
    statistics = tables[1].look_up(splitmix_hash(np.append(token_ids, _START)))
    context = np.array([model.empty_context])
    probability = _interpolate_probabilities(
        statistics[:, 0], context, model.discounts[0], 1 / (model.n_words + 1)
    ).take(inverse)
    context_indices = np.roll(inverse, 1)
    context_indices[offsets[:-1]] = len(unique_indices)
    padded, positions = _pad_with_start_tokens(
        token_ids.take(inverse), offsets, model.order
    )
    for n, discounts in enumerate(model.discounts[1:], start=2):
        # The n-gram that ends just before a token is its context in the next order.
        context = statistics.take(context_indices, axis=0)[:, 1:]
        context_indices = positions - n
        statistics = tables[n].look_up(
            splitmix_hash(
                *(padded[shift : len(padded) - n + 1 + shift] for shift in range(n))
            )
        )
        probability = _interpolate_probabilities(
            statistics[context_indices + 1, 0], context, discounts, probability
        )
    unigram = (raw_counts + pseudo_count) / (
        model.n_tokens + pseudo_count * (model.n_words + 1)
    )
    n_known, unigram_score, score = (
        np.add.reduceat(values, offsets[:-1])
        for values in (
            np.minimum(raw_counts, 1).take(inverse),
            np.log10(unigram).take(inverse),
            np.log10(probability),
        )
    )
    return [
        np.diff(offsets),
        n_known,
        unigram_score,
        score,
        10 ** (-score / np.diff(offsets)),
    ]


def _interpolate_probabilities(
    count: np.ndarray,
    context: np.ndarray,
    discounts: tuple,
    lower_order_prob: np.ndarray | float,
) -> np.ndarray:
    """Compute one order's probabilities from its counts, context statistics and the lower-order probabilities."""
    total = context[:, 0]
    discounted = count - np.array([0, *discounts])[np.minimum(count, 3)]
    backoff_mass = sum(
        discount * context[:, column]
        for column, discount in enumerate(discounts, start=1)
    )
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_prob) / np.maximum(total, 1),
        lower_order_prob,
    )
