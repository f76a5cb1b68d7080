from __future__ import annotations

from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm import de_bruijn, gram_sort
from tests.support import create_df, rows

STRINGS = st.lists(st.binary(max_size=4), max_size=30).map(sorted)


@settings(deadline=None, database=None)
@given(STRINGS.filter(len), STRINGS)
def test_blocks_partition_ngrams_by_range(grams, bounds):
    batch = pa.record_batch(
        {"gram": pa.array(grams, pa.binary()), "count": np.arange(len(grams))}
    )
    blocks = pa.table(gram_sort._to_blocks(batch, pa.array(bounds, pa.binary())))
    offsets = [0, *(bisect_left(grams, bound) for bound in bounds), len(grams)]
    assert blocks["part"].to_pylist() == np.flatnonzero(np.diff(offsets)).tolist()
    for row_index, partition in enumerate(blocks["part"].to_pylist()):
        block_grams, counts = gram_sort._from_blocks(blocks.slice(row_index, 1))
        assert (
            block_grams.to_pylist()
            == grams[offsets[partition] : offsets[partition + 1]]
        )
        assert counts.tolist() == list(
            range(offsets[partition], offsets[partition + 1])
        )


def test_block_and_row_shuffles_produce_same_phrase_counts(spark, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "ab", "É", "語", "a\x01", "b."], n))
        for n in (0, 1, 7, 300, 5000)
    ]
    docs = create_df(
        spark,
        [(lang, text) for lang in ("en", None) for text in (*texts, None)],
        "lang string, text string",
    )
    block_result = rows(
        de_bruijn.build_phrase_graph(docs, min_count=3).phrase_counts(),
        "lang",
        "phrase",
        "count",
    )
    monkeypatch.setattr(gram_sort, "_MOST_RANGES", 0)
    row_result = rows(
        de_bruijn.build_phrase_graph(docs, min_count=3).phrase_counts(),
        "lang",
        "phrase",
        "count",
    )
    assert len(block_result) > 1000
    assert block_result == row_result


def test_frequent_word_in_long_text_does_not_skew_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(gram_sort, "bucket_count", lambda *_: 32)
    long_text = " ".join(
        f"the w{i}" for i in np.random.default_rng(1).permutation(20_000)
    )
    texts = create_df(
        spark,
        [(b"de", long_text), *((b"en", f"note {n}") for n in range(500))],
        "label binary, text string",
    )

    def sum_counts(grams, counts):
        return pa.record_batch({"gram": [b""], "count": [int(counts.sum())]})

    range_totals = gram_sort.reduce_sorted_grams(
        texts, partial(de_bruijn._count_ngrams, order=5), sum_counts
    )
    sizes = [size for (size,) in rows(range_totals, "count")]
    assert sum(sizes) == 41_000
    assert max(sizes) < 3 * 41_000 / 32
