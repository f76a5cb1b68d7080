from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm.blocks import BLOCK_SCHEMA, reduce_by_bucket, to_blocks
from ratinglab.llm.text import (
    LetterSplitter,
    Words,
    code_points,
    decode_texts,
    slice_bounds,
    split_on_whitespace,
)
from tests.llm.support import split_words
from tests.support import rows

TEXTS = st.lists(
    st.none() | st.text("aAbZ@[ \t\n\r\x0b\x1c\x00éÉ 😀漢7", max_size=30), max_size=8
)
SPLITTER = LetterSplitter()


def decode_words(words: Words) -> list[list[str]]:
    flat_words = [
        "".join(map(chr, words.codes[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_and_hashes_words(texts):
    column = pa.array(texts, pa.string())
    words = split_on_whitespace(column)
    expected = [split_words(text, lower=True) for text in texts]
    assert decode_words(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))
    letter_runs = [
        [
            "".join(run).lower()
            for is_alpha, run in groupby(text or "", str.isalpha)
            if is_alpha
        ]
        for text in texts
    ]
    assert decode_words(SPLITTER(*code_points(column))) == letter_runs


def test_hashes_avoid_polynomial_collision_on_thue_morse_words():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    word_hash, complement_hash, duplicate_hash = split_on_whitespace(
        pa.array([f"{word} {word.translate({97: 98, 98: 97})} {word}"])
    ).hashes()
    assert word_hash == duplicate_hash != complement_hash


def test_slices_preserve_text_boundaries_and_invalid_utf8_is_replaced():
    assert slice_bounds(pa.array(["abc", None, "x" * 50, "d", "e"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slice_bounds(pa.array([], pa.string())) == []
    assert decode_texts(pa.array([b"a\xff", None]).view(pa.string())) == ["a�", ""]


def test_blocks_route_every_record_to_its_bucket(spark):
    values = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 300) >> np.arange(300) % 64
    )
    buckets = np.arange(300) % 3
    batches = [
        to_blocks(buckets[mask], [values[mask], values[mask] * 0])
        for mask in (values < 0, values >= 0, [])
    ]

    def aggregate_bucket(bucket, columns):
        return pa.record_batch(
            {
                "bucket": [bucket],
                "n": [len(columns[1])],
                "sum": columns[0].view("i8").sum()[None],
            }
        )

    blocks_df = spark.createDataFrame(pa.Table.from_batches(batches), BLOCK_SCHEMA)
    result_df = reduce_by_bucket(
        blocks_df, 4, 2, aggregate_bucket, "bucket bigint, n bigint, sum bigint"
    )
    assert rows(result_df) == [
        (bucket, (buckets == bucket).sum(), values[buckets == bucket].sum())
        for bucket in range(4)
    ]
