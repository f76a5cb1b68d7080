"""Text utilities for Spark tasks: size-bounded batching, word splitting and hashing on NumPy arrays."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.matrix.arrays import splitmix_hash

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 19
# A polynomial hash modulo 2^64 has known collisions at 1024 characters and above, so long spans use BLAKE2b.
_MAX_POLYNOMIAL_SPAN = 128
_BASE = 0x9E3779B97F4A7C15


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``target_bytes`` each, to bound the size of derived arrays. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``target_bytes`` of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_bounds(batch["text"], target_bytes)
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        (data or b"").decode(errors="replace")
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def hashes_to_slots(hashes: np.ndarray, n_slots: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to slots, preserving their order. ``n_slots`` must be below 2^32."""
    return ((hashes >> 32) * np.asarray(n_slots, np.uint64) >> 32).view(np.int64)


class SpanHasher:
    """Hashes spans of a code point array in constant time. Equal spans get equal hashes regardless of position."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._powers = np.cumprod(np.full(len(codes) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + 1) * self._powers[:-1], out=self._sums[1:])
        self._unshift = pow(_BASE, -len(codes), 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[len(self._codes) - starts]
            * self._unshift
        )
        for span in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_SPAN):
            digest = hashlib.blake2b(
                self._codes[starts[span] : ends[span]], digest_size=8
            ).digest()
            hashes[span] = int.from_bytes(digest)
        return splitmix_hash(hashes)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, indexing one array of code points or bytes with a line feed after each text."""

    codes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def where(
        cls, word_mask: np.ndarray, codes: np.ndarray, text_starts: np.ndarray
    ) -> Words:
        """Build word spans from the runs of true values in ``word_mask``."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(codes, text_starts, boundaries[0::2], boundaries[1::2])

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return SpanHasher(self.codes)(self.starts, self.ends)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a line feed after each text, and the text offsets."""
    strings = decode_texts(texts)
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(
        np.array([len(string) + 1 for string in strings], np.int64)
    )


def split_on_whitespace(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts into words matching ``WORD_PATTERN``, lowercasing A-Z by default."""
    codes, text_starts = code_points(texts)
    if lower:
        codes = codes | ((codes - ord("A") < 26).view(np.uint8) * np.uint8(32))
    return Words.where(
        (codes != 0x20) & (codes - 0x09 > 0x0D - 0x09), codes, text_starts
    )


def split_byte_words(
    texts: pa.Array, separators: bytes
) -> tuple[Words, pa.DictionaryArray]:
    """Split on ASCII separators, which must include the line feed; return byte spans and dictionary-encoded words."""
    data, text_starts = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    word_mask = ~np.isin(np.arange(256), list(separators))[data]
    words = Words.where(word_mask, data, text_starts)
    return (
        words,
        binary_column(
            data[word_mask], lengths_to_offsets(words.ends - words.starts)
        ).dictionary_encode(),
    )


class LetterSplitter:
    """Splits texts into lowercased runs of Unicode letters. Create one instance per task."""

    def __init__(self):
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        is_letter = np.strings.isalpha(characters)
        is_upper = np.strings.isupper(characters)
        characters[is_upper] = [
            char.lower()[0] for char in characters[is_upper].tolist()
        ]
        self._lowered = characters.view("<u4") * is_letter

    def __call__(self, codes: np.ndarray, text_starts: np.ndarray) -> Words:
        letters = self._lowered.take(codes)
        return Words.where(letters != 0, letters, text_starts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column. The column must not contain nulls."""
    values = texts.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from a data buffer and value offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative position per distinct value, and each value's index into those positions."""
    encoded = pa.array(values).dictionary_encode()
    indices = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[indices] = np.arange(len(values))
    return positions, indices
