"""Encode texts as token ids, with a cache so that frequent words are tokenised only once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratinglab.llm.text import (
    binary_column,
    decode_texts,
    lengths_to_offsets,
    utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
_MAX_CACHE_BYTES = 32 << 20
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across a word end (a transition from non-whitespace to whitespace), so texts are split
    at word ends and the ids of each piece are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the text offsets into them."""
        strings = decode_texts(texts)
        if self._token_bytes is None:
            return self._encode(strings)
        data, text_starts = utf8_bytes(pa.array(strings, pa.large_string()))
        is_boundary = _word_ends(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, binary_column(data, boundaries)]
        ).dictionary_encode()
        # Release the dictionary-encoding hash table: it is the worker's largest allocation and the pool would keep it.
        pa.default_memory_pool().release_unused()
        new_ids = self._ids_of(encoded.dictionary[n_cached:])
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids, word_starts = utf8_bytes(self._ids.take(encoded.indices[n_cached:]))
        return (
            ids.view(ID_TYPE),
            word_starts[np.searchsorted(boundaries, text_starts)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Tokenise words in batches, then split the ids by word using the tokens' byte lengths."""
        data, starts = utf8_bytes(words)
        is_batch_start = ~_word_ends(data)[starts]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode(decode_texts(binary_column(data, starts[is_batch_start])))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), starts
        )
        return binary_column(ids, token_offsets * ID_TYPE.itemsize)

    def _encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so that the tokenizers library uses only this task's core.
        ids = [
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.array(list(map(len, ids)))
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where ASCII whitespace follows a character known not to be whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ((data[1:] == 0x20) | (data[1:] - 0x09 <= 0x0D - 0x09)) & (
        data[:-1] > 0x20
    )
    multibyte_ends = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    is_word_end[multibyte_ends] = ~np.isin(
        data[multibyte_ends - 2], _UNICODE_SPACE_BYTES
    )
    return is_word_end


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token for a plain byte-level BPE, or None for any other tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added)
        and all(token["content"].split() == [token["content"]] for token in added)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
