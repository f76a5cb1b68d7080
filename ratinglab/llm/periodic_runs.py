"""Detect and collapse periodic repetition in text, such as looping model output or a scraped carousel.

Checking every period at every word is quadratic, so only periods below 8 are scanned directly. Longer periods are
grouped into scales from P to 2P - 1. Each scale hashes the 2P words starting at each position and keeps the minimum
hash in every window of P positions, its minimizer (Roberts et al. 2004). Windows repeat within a run, so a minimizer
recurs exactly one period later, and no sooner, because its words span a full period. These pairs are seeds, extended by
comparing the actual words. A text of n words takes O(n log n) regardless of period length, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import annotate, records_per_text
from ratinglab.llm.text import (
    Words,
    binary_column,
    split_byte_words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ratinglab.matrix.arrays import splitmix_hash

_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>"
)
_SCHEMA += ", n_dropped bigint, collapsed string"
_WHITE_SPACE = b" \t\n\v\f\r"
_FIRST_SCALE = 8


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (the full text with each run reduced to one period).

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run (start, length, period) is a maximal
    span of at least ``min_words`` words whose smallest period repeats at least ``min_repeats`` times. Runs may overlap
    and nest, and are sorted by start, then period. Words after the first period of any run are removed along with
    their preceding whitespace and counted in ``n_dropped``. A text without runs is unchanged.

    A null text is treated as empty. Every row is kept and processed independently, so empty input gives empty output.
    """
    if min_repeats < 3:
        raise ValueError(
            "Minimizers are only sure to recur in runs of three periods or more."
        )

    def annotate_batch(texts: pa.Array) -> list:
        words, encoded_words = split_byte_words(texts, _WHITE_SPACE)
        offsets = words.offsets
        start, length, period = find_symbol_runs(
            encoded_words.indices.to_numpy(), offsets, min_repeats, min_words
        )
        text_indices = np.searchsorted(offsets, start, side="right") - 1
        runs = records_per_text(
            text_indices,
            len(texts),
            start=start - offsets[text_indices],
            length=length,
            period=period,
        )
        dropped = _words_in_spans(start + period, start + length, offsets[-1])
        return [
            np.diff(offsets),
            runs,
            np.diff(np.searchsorted(dropped, offsets)),
            _remove_words(words, dropped),
        ]

    return annotate(docs, lambda: annotate_batch, _SCHEMA)


def most_repeated_run(runs: str = "runs") -> Column:
    """Return the run with the most repeats (compared exactly), the first on a tie, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def find_symbol_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return each run's start, length and period in sequences of non-negative integers delimited by ``offsets``."""
    # Append a unique sentinel to each text so that no span crosses a text boundary.
    delimited = np.insert(
        symbols.astype(np.int64), offsets[1:], -np.arange(1, len(offsets))
    )
    text_starts = offsets + np.arange(len(offsets))
    candidates = [
        _find_periodic_spans(np.flatnonzero(delimited[:-lag] == delimited[lag:]), lag)
        for lag in range(1, _FIRST_SCALE)
    ]
    candidates += [
        _extend_seeds(delimited, *seeds)
        for seeds in _seeds_by_scale(delimited, np.diff(text_starts), min_repeats)
    ]
    spans = np.hstack(candidates)
    runs = spans[:, spans[1] >= np.maximum(min_repeats * spans[2], min_length)]
    # A run also matches at multiples of its period, so deduplicate and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0], runs[1])]
    runs[0] -= np.searchsorted(text_starts, runs[0], side="right") - 1
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _seeds_by_scale(
    symbols: np.ndarray, text_lengths: np.ndarray, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (positions, periods, scale) for minimizers whose next occurrence is within each scale's period range."""
    positions = np.arange(len(symbols))
    hashes = splitmix_hash(symbols)
    span = 1
    scale = _FIRST_SCALE
    while (is_long_enough := text_lengths > min_repeats * scale).any():
        keep_mask = np.repeat(is_long_enough, text_lengths)
        text_lengths = text_lengths[is_long_enough]
        positions = positions[keep_mask]
        hashes = hashes[keep_mask]
        while span < 2 * scale:
            hashes = splitmix_hash(hashes, np.roll(hashes, -span))
            span = 2 * span
        minimizers = _minimizers(hashes, scale if min_repeats > 3 else 1)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        gaps = np.diff(positions[minimizers])
        is_seed = (
            (hashes[minimizers[1:]] == hashes[minimizers[:-1]])
            & (gaps >= scale)
            & (gaps < 2 * scale)
        )
        yield positions[minimizers[:-1][is_seed]], gaps[is_seed], scale
        scale *= 2


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the leftmost sliding-window minima, using blockwise running minima (van Herk 1992)."""
    blocks = np.full((-(-len(hashes) // window), window), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(hashes)] = hashes << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    window_min = np.minimum(
        suffix_min[: len(hashes) - window + 1], prefix_min[window - 1 : len(hashes)]
    )
    return (window_min[run_starts(window_min)] & 0xFFFFFFFF).view(np.int64)


def _extend_seeds(
    symbols: np.ndarray, seeds: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Extend seeds into the periodic spans that contain them.

    Every window of a run yields a seed, so its seeds form a chain that ends within a window of either end of the run.
    Extending each chain once keeps the cost linear in the run length.
    """
    order = np.lexsort((seeds, periods))
    seeds, periods = seeds[order], periods[order]
    is_chain_start = (np.diff(periods, prepend=0) != 0) | (
        np.diff(seeds, prepend=0) > 4 * scale
    )
    period = periods[is_chain_start]
    start = np.maximum(seeds[is_chain_start] - scale, 0)
    end = np.minimum(
        seeds[np.roll(is_chain_start, -1)] + 3 * scale, len(symbols) - period
    )
    positions = concat_ranges(start, end - start)
    lags = np.repeat(period, end - start)
    is_match = symbols[positions] == symbols[positions + lags]
    return _find_periodic_spans(positions[is_match], lags[is_match])


def _find_periodic_spans(positions: np.ndarray, lags: np.ndarray | int) -> np.ndarray:
    """Return each span's start, length and period, given ascending positions whose symbol recurs at their lag."""
    lags = np.broadcast_to(lags, positions.shape)
    starts = run_starts(positions - np.arange(len(positions)), lags)
    return np.stack(
        [
            positions[starts],
            np.diff(starts, append=len(positions)) + lags[starts],
            lags[starts],
        ]
    )


def _words_in_spans(starts: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    """Return the indices of words covered by at least one span."""
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=n_words + 1) for boundaries in (starts, ends)
    )
    return np.flatnonzero(np.cumsum(start_counts - end_counts))


def _remove_words(words: Words, dropped: np.ndarray) -> pa.Array:
    """Return the texts without the words indexed by ``dropped``, which must not include the first word of a text."""
    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[words.text_starts[1:] - 1] = False
    keep_mask[
        concat_ranges(
            words.ends[dropped - 1], words.ends[dropped] - words.ends[dropped - 1]
        )
    ] = False
    lengths = np.add.reduceat(keep_mask, words.text_starts[:-1], dtype=np.int64)
    return (
        binary_column(words.codes[keep_mask], lengths_to_offsets(lengths))
        .cast(pa.binary())
        .view(pa.string())
    )
