"""Test data and helpers for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.tables import DOCUMENT_SCHEMA
from tests.support import create_df

CORPUS_TABLES = ("documents", "labels", "embeddings", "benchmark")
VOCABULARY = [
    prefix + suffix
    for prefix in "ba de ki lo mu na po ri".split()
    for suffix in "l m n r s t x z".split()
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one",
    "12 + 34 = 46",
    "ÉCOLE école İstanbul ß nbsp wide \x1c\x85 \x00 😀 漢字",
    "x" * 5000,
    "\n\nends with a space ",
]


def generate_text(
    seed: int, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    """Generate random text with sentence and line breaks."""
    rng = random.Random(seed)
    words = rng.choices(vocabulary, k=n_words)
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with IDs starting at 0 unless ``doc_id`` is given."""
    texts = list(texts)
    nulls = [None] * len(texts)
    ids = columns.get("doc_id", range(len(texts)))
    langs = columns.get("lang", nulls)
    sources = columns.get("source")
    lengths = [None if text is None else len(text) for text in texts]
    return create_df(
        spark,
        zip(ids, texts, langs, sources or nulls, lengths, strict=True),
        DOCUMENT_SCHEMA,
    ).repartition(3)


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame with document IDs starting at 0."""
    return create_df(spark, enumerate(values), "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' own names, plus two that need quoting, all set to ``extra``."""
    default_names = (
        "label",
        "row",
        "size",
        "count",
        "place",
        "value",
        "owner",
        "a.b",
        "two words",
    )
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in dict.fromkeys((*default_names, *names))
        ),
    )


def collect_sorted_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, sorted by doc_id with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
