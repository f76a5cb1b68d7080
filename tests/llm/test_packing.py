from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from ratinglab.llm.tokenizing import Encoder
from ratinglab.sources.scratch import materialize
from tests.llm.brute_force import assert_valid_packing, tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, setting, disable_broadcast_joins

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *SPACES,
    *[" "] * 20,
    *"a B é à 漢 😀 7 's ' ! . the <|endoftext|> \x00 ᠎ ​".split(" ") * 3,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    encoder = Encoder(tokenizer(name).to_str())
    for _ in range(10):
        texts = [
            *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(500)),
            *EDGE_CASE_TEXTS,
        ]
        token_ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer(name).encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *["a tie"] * 30,
        "repeated",
        "repeated",
        "same id",
        "no id",
        "no id",
    ]
    doc_ids = [*range(-5, len(texts) - 10), 2**62, 2**62, 2**62, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids),
        "ids",
        "copy",
        "start",
        "offset",
        "running",
    )
    chunks_df = materialize(pack_documents(docs, length=100))
    assert_valid_packing(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).toArrow().to_pylist(),
        zip(doc_ids, texts),
        length=100,
    )
    assert rows(chunks_df.where(f"doc_id = {2**62} AND start = 0"), "copy") == [
        (1,),
        (2,),
        (3,),
    ]
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert rows(pack_documents(docs.repartition(7), length=100)) == rows(chunks_df)

    sequences = rows(
        assemble_sequences(chunks_df, length=100, pad_id=7),
        "sequence_id",
        "ids",
        "n_tokens",
    )
    packed_bytes = b"".join(
        ids for _, _, ids in rows(chunks_df, "sequence_id", "offset", "ids")
    )
    assert b"".join(ids for _, ids, _ in sequences) == packed_bytes + b"\x07\0\0\0" * (
        100 - sequences[-1][2]
    )


def test_packing_groups_by_topic_and_separates_duplicates(spark):
    topics = [
        "sea ship sail wave port",
        "oven bread flour salt bake",
        "star moon orbit sun",
        "law court judge case",
    ]
    texts = [generate_text(seed, 300, topics[seed % 4].split()) for seed in range(200)]
    docs = documents(spark, texts + texts, doc_id=[*range(200)] * 2)
    doc_order = [
        row[2]
        for row in rows(
            pack_documents(docs).where("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ]
    assert doc_order[:200] == doc_order[200:]
    assert np.mean([a % 4 == b % 4 for a, b in pairwise(doc_order)]) > 0.9


def test_handles_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
