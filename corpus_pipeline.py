"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet under ``spark.checkpoint.dir`` and read
back as the next stage's input, so losing an executor only requires rerunning its in-flight tasks.

Every stage except the last preserves its input columns. Null and empty texts pass all filters and are packed as a
single end token, long texts are not truncated, and empty input produces empty output.

Stages run sequentially on the same executors, whose heaps quickly reach their maximum size. Stages that run Python
therefore switch the session to small Arrow batches to limit off-heap memory usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.frames import (
    MAX_BATCH_BYTES_KEY,
    apply_preserving_columns,
    use_small_batches,
)
from ratinglab.llm.jaccard_join import deduplicate_by_similarity
from ratinglab.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from ratinglab.llm.mixing import plan_mix, repeat_documents
from ratinglab.llm.packing import pack_documents
from ratinglab.llm.secret_scan import scan_secrets
from ratinglab.llm.tables import read_documents, read_labels
from ratinglab.llm.toxicity import fit_toxicity, score_toxicity
from ratinglab.sources.scratch import new_folder, scratch_scope, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in ``data_dir``. Duplicates are kept or dropped together."""
    use_small_batches(spark)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic"))
    return apply_preserving_columns(
        docs,
        ["text"],
        lambda df: score_toxicity(df, model).where(F.col("score") < TOXICITY_THRESHOLD),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping one row with the smallest doc_id per group."""
    use_small_batches(spark)
    return deduplicate_by_similarity(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    use_small_batches(spark)
    column_updates = {"text": F.coalesce("redacted", "text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.coalesce(F.length("redacted"), "n_chars")
    return apply_preserving_columns(
        docs,
        ["doc_id", *column_updates],
        lambda df: scan_secrets(df).withColumns(column_updates),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to give the sources weights of 1, 2 and 3 in turn. Upsampled documents keep their doc_id."""
    input_columns = ["doc_id", "text", "source"]
    return apply_preserving_columns(
        docs, input_columns, lambda df: repeat_documents(plan_mix(df, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 1024-token sequences. Return a row per chunk with token ids and checksum."""
    use_small_batches(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks.

    Each stage's intermediate tables are deleted once its output is written. The session's batch size is restored on exit.
    """
    docs = read_documents(spark, data_dir)
    original_batch_limit = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    try:
        for name, stage in STAGES:
            stage_dir = new_folder(spark, name)
            with scratch_scope(spark):
                result = stage(spark, docs, data_dir)
                write_parquet(result, stage_dir)
            docs = spark.read.schema(result.schema).parquet(stage_dir)
    finally:
        if original_batch_limit is None:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)
    return docs
