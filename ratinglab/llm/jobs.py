"""Predefined corpus jobs, each applying one operator to a full table in a data directory.

Jobs that train a model hold out one fold of the documents and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import mixing
from ratinglab.llm.collocations import score_collocations, top_collocations
from ratinglab.llm.de_bruijn import build_phrase_graph
from ratinglab.llm.decontamination import (
    measure_contamination,
    find_contamination_matches,
)
from ratinglab.llm.frames import join_lookup
from ratinglab.llm.jaccard_join import similarity_groups
from ratinglab.llm.kneser_ney import fit_ngram_model, score_texts
from ratinglab.llm.language_id import fit_languages, identify_languages
from ratinglab.llm.packing import pack_documents
from ratinglab.llm.positional_index import build_index
from ratinglab.llm.quality_classifier import fit_quality, score_quality
from ratinglab.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    quality_signals,
)
from ratinglab.llm.search import quantize, top_inner_products
from ratinglab.llm.secret_scan import BASE_RULES, scan_secrets
from ratinglab.llm.tables import (
    in_fold,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from ratinglab.llm.toxicity import fit_toxicity, score_toxicity
from ratinglab.llm.training import deduplicate_labels
from ratinglab.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Kneser-Ney trigram model trained on 90% of them, alongside a unigram baseline."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(10, 0))
    model = fit_ngram_model(docs.where("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk with a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), "toxic_sentences"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantized inner product for each vector whose id is divisible by 50."""
    vectors = quantize(read_embeddings(spark, data_dir))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and the spans of each language it contains."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and count the words sampled from each document."""
    mix_plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality signals, then apply fixed rules and per-language cutoffs calibrated on the labels."""
    signals = materialize(quality_signals(read_documents(spark, data_dir)).drop("text"))
    holdout = join_lookup(
        signals,
        deduplicate_labels(read_labels(spark, data_dir, "quality")),
        how="inner",
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_cutoffs(signals, calibrate_cutoffs(holdout)).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return similarity_groups(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a classifier trained on labelled documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_quality(docs.where(~held_out), read_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        *_prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in exact 10-gram benchmark matches and in near matches with inserted words."""
    index = build_index(read_documents(spark, data_dir))
    return measure_contamination(
        index, find_contamination_matches(index, read_benchmark(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2000 collocations of two to five words that occur at least 100 times."""
    top_phrases = top_collocations(
        score_collocations(build_phrase_graph(read_documents(spark, data_dir)))
    )
    count_exprs = ("count AS a", "left_count AS l", "right_count AS r", "n_lang AS n")
    return top_phrases.selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score", "path_words"
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
