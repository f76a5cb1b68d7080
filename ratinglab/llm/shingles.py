"""Word shingle sets and their partitioning into segments for the pigeonhole filter."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratinglab.llm.text import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_bounds,
    hashes_to_slots,
    split_on_whitespace,
)
from ratinglab.matrix.arrays import splitmix_hash

SKETCH_WORDS = 16
_WORD_MULTIPLIER = 0xD6E8FEB86659FD93


def parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of ``SKETCH_WORDS`` integers per set; each shingle flips one bit (Sandes, Teodoro and Melo 2020).

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    sketches = np.zeros((len(offsets) - 1, SKETCH_WORDS), np.uint64)
    indices = offsets_to_segment_ids(offsets) * SKETCH_WORDS + hashes_to_slots(
        hashes, SKETCH_WORDS
    )
    np.bitwise_xor.at(sketches.ravel(), indices, 1 << hashes % 64)
    return sketches.view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words`` words forms a single
    shingle, and a text with no words has an empty set and matches nothing.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
            )

    def exact_set(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's set of unhashed shingles."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles as a flat array, with per-text offsets."""
        hashes, sizes = zip(
            *(self._hash_slice(texts[rows]) for rows in slice_bounds(texts))
        )
        return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))

    def signatures(
        self, hashes: np.ndarray, offsets: np.ndarray, deletions: bool
    ) -> dict[str, np.ndarray]:
        """Hash each set's subset in every segment, and optionally each variant of it with one member deleted.

        Band b holds the sets whose size has bit length b. Its segment count is one more than the maximum Hamming
        distance between any of its sets and a similar set. A set is partitioned once for its own band, where it is
        ``indexed``, and once for each lower band that could contain a similar set.
        """
        sizes = np.diff(offsets)
        own_band = np.frexp(sizes)[1]
        lowest_band = np.frexp(-(-sizes * self.percent // 100))[1]
        n_bands = np.where(sizes > 0, own_band - lowest_band + 1, 0)
        text_ids = np.repeat(np.arange(len(sizes)), n_bands)
        band = concat_ranges(lowest_band, n_bands)
        n_segments = ((1 << band) - 1) * (100 - self.percent) // self.percent + 1
        subset_offsets = lengths_to_offsets(n_segments)
        members = hashes[concat_ranges(offsets[text_ids], sizes[text_ids])]
        subset_ids = np.repeat(subset_offsets[:-1], sizes[text_ids]) + hashes_to_slots(
            members, np.repeat(n_segments, sizes[text_ids])
        )
        text_band_ids = offsets_to_segment_ids(subset_offsets)
        segment = np.arange(len(text_band_ids)) - subset_offsets[text_band_ids]
        # Subset hashes are additive, so deleting a member only takes a subtraction.
        signature = splitmix_hash(band[text_band_ids], segment)
        np.add.at(signature, subset_ids, members)
        subset = np.arange(len(text_band_ids))
        if deletions:
            subset = np.append(subset, subset_ids)
            signature = np.append(signature, signature[subset_ids] - members)
        return {
            "text": text_ids[text_band_ids][subset],
            "band": band[text_band_ids][subset],
            "indexed": (band == own_band[text_ids])[text_band_ids][subset],
            "n_segments": n_segments[text_band_ids][subset],
            "segment": segment[subset],
            "n_members": np.bincount(subset_ids, minlength=len(text_band_ids))[subset],
            "deleted": np.arange(len(subset)) >= len(text_band_ids),
            "signature": signature.view(np.int64),
        }

    def _hash_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(texts)
        offsets, padding = words.offsets, self.words - 1
        padded = np.insert(words.hashes(), np.repeat(offsets[1:], padding), 0)
        rolling = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.words):
            rolling = (rolling ^ rolling >> 29) * _WORD_MULTIPLIER + padded[
                shift : shift + len(rolling)
            ]
        counts = np.minimum(np.diff(offsets), np.maximum(np.diff(offsets) - padding, 1))
        hashes = splitmix_hash(
            rolling[
                concat_ranges(offsets[:-1] + padding * np.arange(len(counts)), counts)
            ]
        )
        bounds = lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.append(hashes != np.roll(hashes, 1), True)
        is_new[bounds] = True
        return hashes[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[bounds])
