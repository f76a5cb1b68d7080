"""Integration tests for the built-in corpus jobs and pipeline, using the sample data."""

from __future__ import annotations

import hashlib
import math
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratinglab.llm import jobs, jobs_sql
from ratinglab.llm.frames import MAX_BATCH_BYTES_KEY
from ratinglab.llm.quality_rules import RULES
from ratinglab.llm.tables import in_fold, read_documents
from ratinglab.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    CORPUS_TABLES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, data_folder, run_jobs

COLUMNS = {
    jobs.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.toxicity_scores: "doc_id held_out score predicted",
    jobs.nearest_vectors: "query_id rank vec_id score",
    jobs.document_languages: "doc_id held_out lang_pred score",
    jobs.secret_findings: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.source_mix: "doc_id size source_size target taken",
    jobs.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.near_duplicate_groups: "doc_id n_shingles component_id",
    jobs.quality_scores: "doc_id held_out score predicted",
    jobs.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    jobs.phrase_collocations: "lang rank phrase a l r n score",
}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def load_rows_by_doc_id(name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_folder('sf0.01')}/{name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def results(spark):
    return run_jobs(spark, COLUMNS, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def beside_documents(results):
    docs = load_rows_by_doc_id("documents")
    labels = load_rows_by_doc_id("labels")

    def join_with_inputs(job) -> list[dict]:
        records = results[job].result().to_pylist()
        assert sorted(row["doc_id"] for row in records) == sorted(docs)
        return [
            row | docs[row["doc_id"]] | labels.get(row["doc_id"], {}) for row in records
        ]

    return join_with_inputs


@pytest.mark.parametrize("job", COLUMNS)
def test_output_columns(results, job):
    expected = COLUMNS[job].split()
    assert results[job].result().column_names[: len(expected)] == expected


@pytest.mark.parametrize(
    "job", [job for job in COLUMNS if hasattr(jobs_sql, job.__name__.upper())]
)
def test_matches_reference_sql(results, job):
    expected = run_corpus_sql(
        getattr(jobs_sql, job.__name__.upper()), data_folder("sf0.01")
    )
    assert expected.num_rows
    assert_same_table(results[job].result().select(expected.column_names), expected)


def test_language_model_scores(beside_documents):
    records = beside_documents(jobs.language_model_scores)
    model = brute_force.KneserNey(
        [row["text"] for row in records if assign_fold(row["doc_id"], 10)], 3
    )
    for row in records:
        assert row["held_out"] == (assign_fold(row["doc_id"], 10) == 0)
        scores = (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        assert scores == pytest.approx(model.scores(row["text"]), rel=1e-9)
    assert {row["train_tokens"] for row in records} == {sum(model.unigrams.values())}
    assert (
        sum(row["score"] - row["base_score"] for row in records if row["held_out"]) > 0
    )


def test_packed_pieces(results):
    docs = [
        (doc_id, row["text"])
        for doc_id, row in load_rows_by_doc_id("documents").items()
    ]
    brute_force.assert_valid_packing(
        results[jobs.packed_pieces].result().to_pylist(), docs
    )


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold", "cutoff"),
    [
        (jobs.toxicity_scores, "toxic", 3, 1, 0.7),
        (jobs.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_held_out_accuracy(beside_documents, job, label, n_folds, fold, cutoff):
    records = beside_documents(job)
    for row in records:
        assert row["held_out"] == (assign_fold(row["doc_id"], n_folds) == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= cutoff)
    recalls = [
        np.mean(
            [
                r["predicted"] == c
                for r in records
                if r["held_out"] and r.get(label) == c
            ]
        )
        for c in (0, 1)
    ]
    assert min(recalls) >= 0.75 and max(recalls) >= 0.98


def test_document_languages(beside_documents):
    records = beside_documents(jobs.document_languages)
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 4) == 2) for row in records
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in records if row["held_out"]])
        >= 0.98
    )


def test_secret_findings(beside_documents):
    records = beside_documents(jobs.secret_findings)
    for row in records:
        spans = brute_force.find_baseline_secrets(row["text"])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(span[0] for span in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row["spans"].split(","))
    assert any(row["spans"] for row in records)


def test_source_mix(beside_documents):
    records = beside_documents(jobs.source_mix)
    sizes = Counter()
    for row in records:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    scale = max(row["target"] / weights[row["source"]] for row in records)
    for row in records:
        assert (row["size"], row["source_size"]) == (
            len(split_words(row["text"])),
            sizes[row["source"]],
        )
        assert row["target"] == pytest.approx(
            min(3 * row["source_size"], scale * weights[row["source"]])
        )
        assert (
            abs(row["taken"] - row["size"] * row["target"] / row["source_size"])
            < row["size"]
        )
    assert sum(
        {row["source"]: row["target"] for row in records}.values()
    ) == pytest.approx(sizes.total())


def test_quality_verdicts(beside_documents):
    records = beside_documents(jobs.quality_verdicts)
    assert all(
        brute_force.compute_quality_signals(row["text"]).items() <= row.items()
        for row in records
    )
    assert not any(row["kept"] for row in records if row["base_failed"])
    cutoffs = np.array([rule.cutoffs(32) for rule in RULES])
    languages = {row["lang"] for row in records}
    n_rejected = 0

    def compute_ratios(row: dict) -> list[float]:
        n_lines = sum(bool(split_words(line)) for line in row["text"].split("\n"))
        counts = row | {
            "n_lines": n_lines,
            "n_capitals": sum(map(str.isupper, row["text"])),
        }
        return [counts[rule.numerator] / counts[rule.denominator] for rule in RULES]

    for language in languages:
        lang_rows = [
            row for row in records if row["lang"] == language and not row["base_failed"]
        ]
        exceeds = np.array(list(map(compute_ratios, lang_rows)))[:, :, None] > cutoffs
        good, bad = (
            exceeds[[row.get("quality") == label for row in lang_rows]]
            for label in (1, 0)
        )
        cdf = np.cumsum(
            [
                math.comb(len(good), k) * 0.05**k * 0.95 ** (len(good) - k)
                for k in range(len(good) + 1)
            ]
        )
        is_significant = cdf[good.any(axis=1).sum(axis=0)] <= 0.1 / len(languages)
        net_gains = (bad.sum(axis=0) - good.sum(axis=0)) * is_significant
        cutoff_indices = 32 - net_gains[:, ::-1].argmax(axis=1)
        rejected = (
            exceeds[:, range(len(RULES)), cutoff_indices] & (net_gains.max(axis=1) > 0)
        ).any(axis=1)
        assert [row["kept"] for row in lang_rows] == list(~rejected)
        n_rejected += rejected.sum()
    assert n_rejected > 0


@pytest.mark.parametrize(
    ("job", "n_folds", "fold", "budget"),
    [
        (jobs.toxicity_scores, 3, 1, 40),
        (jobs.document_languages, 4, 2, 3),
        (jobs.quality_scores, 5, 0, 30),
    ],
)
def test_training_ignores_held_out_rows_and_is_not_dominated_by_huge_document(
    spark, results, tmp_path, job, n_folds, fold, budget
):
    def run_job(name: str, docs: list[dict], labels: list[dict]) -> list[dict]:
        (tmp_path / name).mkdir()
        for rows, table_name in ((docs, "documents"), (labels, "labels")):
            pq.write_table(
                pa.Table.from_pylist(rows), tmp_path / name / f"{table_name}.parquet"
            )
        return collect_sorted_by_doc_id(job(spark, str(tmp_path / name)))

    def corrupt_held_out(name: str, **values) -> list[dict]:
        return [
            row | values if assign_fold(i, n_folds) == fold else row
            for i, row in load_rows_by_doc_id(name).items()
        ]

    baseline = results[job].result().sort_by("doc_id").to_pylist()
    assert (
        run_job(
            "spoiled",
            corrupt_held_out("documents", lang="xx", source="x"),
            corrupt_held_out("labels", toxic=1, quality=0),
        )
        == baseline
    )
    docs = load_rows_by_doc_id("documents")
    labels = load_rows_by_doc_id("labels")
    first_sampled = (
        spark.range(10**9, 10**9 + 10**5).toDF("doc_id").where(~in_fold(n_folds, fold))
    )
    first_sampled = (
        first_sampled.orderBy(F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 11))
        .first()
        .doc_id
    )
    template = next(
        doc
        for i, doc in docs.items()
        if labels.get(i) == {"doc_id": i, "quality": 1, "toxic": 0}
    )
    huge_doc = template | {
        "doc_id": first_sampled,
        "text": (template["text"] + "\n")
        * (budget * 10**6 // (len(template["text"]) + 1) - 1),
    }
    actual = run_job(
        "huge",
        [*docs.values(), huge_doc],
        [*labels.values(), labels[template["doc_id"]] | {"doc_id": first_sampled}],
    )
    prediction_col = "lang_pred" if job is jobs.document_languages else "predicted"
    assert (
        np.mean(
            [
                a[prediction_col] == b[prediction_col]
                for a, b in zip(baseline, actual)
                if a["held_out"]
            ]
        )
        >= 0.98
    )


def test_all_jobs_handle_empty_tables_and_edge_case_texts(spark, tmp_path):
    empty_dir = tmp_path / "empty"
    edge_case_dir = tmp_path / "odd"
    empty_dir.mkdir()
    for name in CORPUS_TABLES:
        pq.write_table(
            pq.read_table(f"{data_folder()}/{name}.parquet")[:0],
            empty_dir / f"{name}.parquet",
        )
    pq.write_table(
        documents(spark, EDGE_CASE_TEXTS).toArrow(),
        shutil.copytree(empty_dir, edge_case_dir) / "documents.parquet",
    )
    assert not any(
        future.result().num_rows
        for future in run_jobs(spark, COLUMNS, str(empty_dir)).values()
    )
    for job, future in run_jobs(spark, COLUMNS, str(edge_case_dir)).items():
        doc_ids = future.result().to_pydict().get("doc_id", [])
        assert set(doc_ids) == set(
            range(len(EDGE_CASE_TEXTS) * COLUMNS[job].startswith("doc_id"))
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    data_dir = data_folder("sf0.01")
    labels = load_rows_by_doc_id("labels")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "a repeated row",
        "a repeated row",
        "no id",
    ]
    edge_case_docs = documents(
        spark, texts, doc_id=[*range(-len(texts), -3), -1, -1, None]
    )
    docs = with_conflicting_columns(
        read_documents(spark, data_dir).union(edge_case_docs),
        "score",
        "redacted",
        "copies",
        "target",
    )
    snapshots = [collect_sorted_by_doc_id(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        snapshots.append(collect_sorted_by_doc_id(docs))
    raw, non_toxic, deduplicated, redacted, mixed, pieces = snapshots
    assert all(
        list(row) == list(raw[0]) and row["score"] == row["size"] == "extra"
        for row, *_ in snapshots[:-1]
    )

    def count_label(records: list[dict], toxic: int) -> int:
        return sum(
            labels.get(row["doc_id"], {}).get("toxic") == toxic for row in records
        )

    assert count_label(non_toxic, 0) == count_label(raw, 0) and count_label(
        non_toxic, 1
    ) <= 0.05 * count_label(raw, 1)
    texts_by_id = {
        row["doc_id"]: row["text"] for row in non_toxic if row["doc_id"] is not None
    }
    canonical_ids = set(
        brute_force.components(texts_by_id, brute_force.links(texts_by_id)).values()
    )
    assert [row["doc_id"] for row in deduplicated] == [*sorted(canonical_ids), None]
    assert deduplicated != redacted
    for before, after in zip(deduplicated, redacted, strict=True):
        assert (before == after) == (
            not brute_force.find_baseline_secrets(before["text"])
        )
        assert not brute_force.find_baseline_secrets(after["text"]) and (
            after["n_chars"] or 0
        ) == len(after["text"] or "")
    redacted_by_id = {row["doc_id"]: row for row in redacted}
    assert all(row == redacted_by_id[row["doc_id"]] for row in mixed)
    assert {1, 2} <= set(Counter(row["doc_id"] for row in mixed).values()) <= {1, 2, 3}
    brute_force.assert_valid_packing(
        pieces, [(row["doc_id"], row["text"]) for row in mixed]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_folder()}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_is_batch_size_independent_and_restores_config(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "4096")
    small_batch_result = sorted(corpus_pipeline.run(spark, data_folder()).collect())
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "4096"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert (
        sorted(corpus_pipeline.run(spark, data_folder()).collect())
        == small_batch_result
        != []
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
