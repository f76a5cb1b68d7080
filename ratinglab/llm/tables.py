"""Readers for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.sizing import repartition_if_small

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it by doc_id if it is small."""
    return repartition_if_small(
        spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet"),
        by=["doc_id"],
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table, ``quality`` or ``toxic``, as (doc_id, label)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(column).cast("int").alias("label")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table as (vec_id, embedding)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test items in the ``benchmark`` table as (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the doc_id string modulo ``n_folds`` equals ``fold``; false for a null doc_id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
