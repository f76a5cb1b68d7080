"""On-disk hash table from 64-bit hashes to integer values, stored as sorted arrays in a few memory-mapped files.

The leading bits of a hash select a shard, the next bits select a slot in the shard's directory, and only the bits after
those are stored. With 32 stored bits, the false positive rate is below one in 100 million lookups for up to about
10^11 entries; with 64, only identical hashes match.

Each shard is sized so that one task can sort it, so the shard count grows with the table. The file count is bounded:
each file holds a contiguous range of shards, followed by a footer with their layouts. All shards in a file are searched
in one pass, so lookup cost depends only on the number of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ratinglab.llm.blocks import Columns
from ratinglab.llm.text import factorize_values, lengths_to_offsets, run_starts
from ratinglab.matrix.arrays import splitmix_hash

_ENTRIES_PER_SLOT = 32
# Bit masks indexed by integer width in bytes.
_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64).view(
    np.int64
)


class _Layout(NamedTuple):
    """Byte offsets of a shard's four arrays within its file, and the byte widths of their elements."""

    directory: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    end: np.ndarray
    slot_bits: np.ndarray
    directory_width: np.ndarray
    code_width: np.ndarray
    value_width: np.ndarray


_N_FIELDS = len(_Layout._fields)
_IS_OFFSET_FIELD = np.arange(_N_FIELDS) <= _Layout._fields.index("end")


@dataclass(frozen=True)
class HashArrays:
    """Metadata for a table of ``2 ** shard_bits`` shards, stored in at most ``2 ** file_bits`` files."""

    name: str
    shard_bits: int
    n_values: int
    stored_bits: int = 32
    file_bits: int = 7

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    @property
    def n_files(self) -> int:
        return 1 << min(self.file_bits, self.shard_bits)

    @property
    def shards_per_file(self) -> int:
        return self.n_shards // self.n_files

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash."""
        return _leading_bits(hashes, self.shard_bits)

    def path(self, folder: str, file_index: int) -> str:
        """Return the path of a merged file."""
        return self._path(
            folder, file_index * self.shards_per_file, self.shards_per_file
        )

    def write(
        self, folder: str, shard: int, hashes: np.ndarray, values: Columns
    ) -> None:
        """Write one shard of sorted, distinct hashes to its own file. Value rows are dictionary-encoded."""
        slot_bits = (len(hashes) // _ENTRIES_PER_SLOT).bit_length()
        slot, fingerprints = self.split(hashes, slot_bits)
        unique_indices, codes = factorize_values(splitmix_hash(*values))
        rows = np.stack([column[unique_indices] for column in values], axis=1).ravel()
        directory, codes, rows = map(
            _to_min_width_bytes,
            (
                lengths_to_offsets(np.bincount(slot, minlength=1 << slot_bits)),
                codes,
                rows,
            ),
        )
        # Pad to a multiple of 8 bytes so the hashes stay aligned, even after shards are concatenated.
        arrays = [
            array.tobytes() + bytes(-array.nbytes % 8)
            for array in (directory, fingerprints, codes, rows)
        ]
        widths = [array.shape[1] for array in (directory, codes, rows)]
        layout = np.array(
            [*lengths_to_offsets(np.array(list(map(len, arrays)))), slot_bits, *widths],
            "<i8",
        )
        write_file_atomically(self._path(folder, shard, 1), [*arrays, layout.tobytes()])

    def merge(self, folder: str, file_index: int) -> None:
        """Merge this file's shards from ``write``, loading one at a time, and delete the originals. Idempotent."""
        if self.shards_per_file == 1:
            return
        filesystem, base_path = fs.FileSystem.from_uri(folder)
        shards = range(
            file_index * self.shards_per_file, (file_index + 1) * self.shards_per_file
        )
        if not filesystem.get_file_info(self.path(base_path, file_index)).is_file:
            write_file_atomically(
                self.path(folder, file_index),
                _concat_shards(
                    read_file(self._path(folder, shard, 1)) for shard in shards
                ),
            )
        for file_info in filesystem.get_file_info(
            [self._path(base_path, shard, 1) for shard in shards]
        ):
            if file_info.is_file:
                filesystem.delete_file(file_info.path)

    def split(
        self, hashes: np.ndarray, slot_bits: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its slot within the shard and its fingerprint (the stored bits)."""
        remaining_bits = hashes << self.shard_bits
        slot_bits = np.asarray(slot_bits).astype(np.uint64)
        fingerprints = (remaining_bits << slot_bits) >> (64 - self.stored_bits)
        return _leading_bits(remaining_bits, slot_bits), fingerprints.astype(
            f"<u{self.stored_bits // 8}"
        )

    def _path(self, folder: str, first_shard: int, n_shards: int) -> str:
        return f"{folder}/{self.name}-{first_shard:06d}-{first_shard + n_shards - 1:06d}.arrays"


class MappedArrays:
    """Per-task table reader. Files are memory-mapped lazily, and workers on the same machine share the pages.

    Files in an unmounted folder cannot be mapped, so their shards are read on demand and not cached.
    """

    def __init__(self, table: HashArrays, folder: str):
        self._table = table
        self._filesystem, self._folder = fs.FileSystem.from_uri(folder)
        self._mounted = is_mounted(folder)
        self._mapped: dict[int, _Shards] = {}

    def values_of_shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the entry count for each."""
        return self._read_shard(shard).tally()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one value row per hash, with zeros for missing hashes."""
        order, sorted_hashes = sort_keys(hashes)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        unique_hashes = sorted_hashes.compress(is_first)
        inverse = np.empty(len(hashes), np.int32)
        inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
        values = np.empty((len(unique_hashes), self._table.n_values), np.int64)
        open_partition, n_shards = (
            (self._map_file, self._table.shards_per_file)
            if self._mounted
            else (self._read_shard, 1)
        )
        partition_ids = self._table.shard_of(unique_hashes) // n_shards
        starts = run_starts(partition_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(unique_hashes)]):
            values[start:end] = open_partition(int(partition_ids[start])).search(
                unique_hashes[start:end]
            )
        return values.take(inverse, axis=0)

    def look_up_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``look_up``, but faster when most hashes are duplicates, such as the word hashes of a text."""
        unique_indices, inverse = factorize_values(hashes)
        return self.look_up(hashes[unique_indices]).take(inverse, axis=0)

    def _map_file(self, file_index: int) -> _Shards:
        if file_index not in self._mapped:
            with pa.memory_map(
                self._table.path(self._folder, file_index)
            ) as mapped_file:
                self._mapped[file_index] = _Shards(
                    self._table, mapped_file.read_buffer(), self._table.shards_per_file
                )
        return self._mapped[file_index]

    def _read_shard(self, shard: int) -> _Shards:
        file_index, index_in_file = divmod(shard, self._table.shards_per_file)
        with self._filesystem.open_input_file(
            self._table.path(self._folder, file_index)
        ) as file:
            layout_offset = file.size() - 8 * _N_FIELDS * (
                self._table.shards_per_file - index_in_file
            )
            fields = np.frombuffer(file.read_at(8 * _N_FIELDS, layout_offset), "<i8")
            layout = _Layout(*fields.tolist())
            arrays = file.read_at(layout.end - layout.directory, layout.directory)
        return _Shards(
            self._table,
            arrays + (fields - _IS_OFFSET_FIELD * layout.directory).tobytes(),
            1,
        )


class _Shards:
    """A range of consecutive shards backed by one contiguous buffer."""

    def __init__(self, table: HashArrays, content: bytes | pa.Buffer, n_shards: int):
        self._table = table
        self._layouts = (
            np.frombuffer(content, "<i8")[-n_shards * _N_FIELDS :]
            .reshape(n_shards, _N_FIELDS)
            .T.copy()
        )
        self._hashes = np.frombuffer(content, f"<u{table.stored_bits // 8}")
        # Overlapping 8-byte windows, one per byte offset; reads mask them down to the integer's width.
        self._windows = np.ndarray(len(content) - 7, "<i8", self._hashes, strides=1)

    def search(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the values of hashes that belong to these shards."""
        n_shards = self._layouts.shape[1]
        shards = self._table.shard_of(hashes) % n_shards if n_shards > 1 else 0
        layout = _Layout(*self._layouts.take(shards, axis=1))
        slot, targets = self._table.split(hashes, layout.slot_bits)
        base_index = layout.hashes // self._hashes.itemsize
        bounds = self._windows[layout.directory + layout.directory_width * slot]
        mask = _MASKS[layout.directory_width]
        start = base_index + (bounds & mask)
        end = base_index + (bounds >> 8 * layout.directory_width & mask)
        # Vectorized binary search within each slot for the last stored hash <= the target.
        pos = start.copy()
        last = np.maximum(end - 1, start)
        for bit in reversed(range(int((last - start).max()).bit_length())):
            pos += (
                self._hashes.take(np.minimum(pos + (1 << bit), last)) <= targets
            ).astype(np.int64) << bit
        pos = np.minimum(pos, last)
        present = (start < end) & (self._hashes.take(pos) == targets)
        return self._values(
            layout,
            self._numbers(layout.codes, layout.code_width, pos - base_index) * present,
            present,
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard's distinct value rows and the entry count for each."""
        layout = _Layout(*self._layouts[:, 0])
        n_entries = self._numbers(
            layout.directory, layout.directory_width, 1 << layout.slot_bits
        )
        counts = np.bincount(
            self._numbers(layout.codes, layout.code_width, np.arange(n_entries))
        )
        return self._values(layout, np.arange(len(counts)), True), counts

    def _values(
        self, layout: _Layout, codes: np.ndarray, present: np.ndarray | bool
    ) -> np.ndarray:
        flat_indices = (
            codes * self._table.n_values + np.arange(self._table.n_values)[:, None]
        )
        return (
            self._numbers(layout.values, layout.value_width, flat_indices) * present
        ).T

    def _numbers(
        self, start: np.ndarray, width: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return self._windows[start + width * positions] & _MASKS[width]


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` of unsigned 64-bit keys, along with the sorted keys.

    Each key's low bits are replaced with its index, so that a plain sort, which is faster, does nearly all the work.
    """
    index_bits = len(keys).bit_length()
    leading_zeros = 64 - int(keys.max(initial=1)).bit_length()
    packed = keys << leading_zeros >> index_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if np.all(sorted_keys[:-1] <= sorted_keys[1:]):
        return order, sorted_keys
    tiebreak_order = np.argsort(sorted_keys, kind="stable")
    return order.take(tiebreak_order), sorted_keys.take(tiebreak_order)


def is_mounted(folder: str) -> bool:
    """Return whether the folder is on a locally mounted filesystem, so its files can be memory-mapped."""
    return folder.startswith(("/", "file:"))


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and then move it into place, so failed or duplicate task attempts are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path) as file:
        for chunk in chunks:
            file.write(chunk)
    filesystem.move(temp_path, path)


def read_file(uri: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as file:
        return file.read()


def _concat_shards(shard_files: Iterable[bytes]) -> Iterator[bytes]:
    """Yield each shard's arrays, followed by a footer with all their layouts."""
    layouts, bytes_written = [], 0
    for content in shard_files:
        arrays = content[: -8 * _N_FIELDS]
        layout = np.frombuffer(content[-8 * _N_FIELDS :], "<i8")
        layouts.append((layout + _IS_OFFSET_FIELD * bytes_written).tobytes())
        bytes_written += len(arrays)
        yield arrays
    yield b"".join(layouts)


def _leading_bits(hashes: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return (hashes >> 1 >> (63 - bits)).view(np.int64)


def _to_min_width_bytes(numbers: np.ndarray) -> np.ndarray:
    """Encode each number as a row of little-endian bytes, using the minimum width that fits the largest."""
    width = -(-int(numbers.max(initial=0)).bit_length() // 8)
    return numbers.astype("<u8").view(np.uint8).reshape(len(numbers), 8)[:, :width]
