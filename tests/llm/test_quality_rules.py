"""Quality rule tests using synthetic low-quality text."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ratinglab.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    quality_signals,
)
from tests.llm.brute_force import compute_quality_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, rows

SYMBOL_RULES = [Rule("symbols", "n_symbols", "n_words", 0.0, 1.0)]
SIGNALS_SCHEMA = (
    "lang string, n_symbols bigint, n_words bigint, base_failed boolean, label int"
)


def exact_binomial_cdf(k: int, n: int) -> float:
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\t", "\n", "#|<é😀 ", " \n"]
    texts = [
        *("".join(rng.choices(fragments, k=length)) for length in range(300)),
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
    ]
    texts += [
        f"{generate_text(1, 40)} {generate_text(0, 100_000)} {generate_text(1, 40)}",
        "same " * 50_000,
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None] * len(texts)), "n_words", "run", "x"
    )
    signals_df = quality_signals(docs)
    plan = physical_plan(signals_df)
    for row in collect_sorted_by_doc_id(signals_df):
        assert compute_quality_signals(row["text"]).items() <= row.items()
        assert row["place"] == "extra"
    assert plan.count("array_join") == 1 and not any(
        node in plan for node in ("Python", "Pandas", "Arrow")
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 10), (1, 10), (10, 10), (30, 1000), (700, 16_000)]
    result_df = create_df(spark, cases, "k bigint, n bigint").select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert [p for *_, p in rows(result_df)] == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-9
    )


def test_calibrates_cutoff_per_stratum_with_sufficient_data(spark):
    def make_stratum_rows(lang, n_positive, spread):
        positives = [
            (lang, spread * i // n_positive, 1000, False, 1) for i in range(n_positive)
        ]
        return positives + [(lang, i % 1000, 1000, False, 0) for i in range(5000)]

    data = [
        *make_stratum_rows("wide", 1000, 800),
        *make_stratum_rows(None, 400, 400),
        *make_stratum_rows("few", 40, 100),
    ]
    ignored_rows = [
        ("wide", 999, 1000, False, None),
        ("wide", 999, 1000, True, 1),
    ] * 300
    cutoffs_df = calibrate_cutoffs(
        create_df(spark, data + ignored_rows, SIGNALS_SCHEMA),
        rules=SYMBOL_RULES,
        steps=128,
    )

    def find_strictest_valid_cutoff(lang):
        symbol_ratios = [
            n_symbols / 1000
            for row_lang, n_symbols, _, _, label in data
            if row_lang == lang and label == 1
        ]
        rejection_counts = {
            cutoff: sum(ratio > cutoff for ratio in symbol_ratios)
            for cutoff in SYMBOL_RULES[0].cutoffs(128)
        }
        return min(
            cutoff
            for cutoff, k in rejection_counts.items()
            if k < 60 and exact_binomial_cdf(k, len(symbol_ratios)) <= 0.1 / 3
        )

    wide_cutoff = find_strictest_valid_cutoff("wide")
    assert rows(cutoffs_df, "stratum", "cutoff") == [
        (None, find_strictest_valid_cutoff(None)),
        ("wide", wide_cutoff),
    ]
    boundary = int(wide_cutoff * 128)
    holdout_rows = [
        ("wide", boundary, False),
        ("wide", boundary + 1, False),
        (None, boundary, False),
        ("few", 500, False),
        ("new", 0, True),
    ]
    holdout_df = create_df(
        spark,
        [(lang, n, 128, failed, i) for i, (lang, n, failed) in enumerate(holdout_rows)],
        SIGNALS_SCHEMA,
    )
    actual = rows(
        apply_cutoffs(
            holdout_df.withColumn("kept", F.lit("x")), cutoffs_df, rules=SYMBOL_RULES
        ),
        "label",
        "kept",
    )
    assert [kept for _, kept in actual] == [True, False, False, True, False]


def test_rejects_low_quality_text_and_keeps_clean_text(spark):
    def make_labelled_signals(seeds):
        corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
        texts = [
            corruptions.get(seed % 10, str)(generate_text(seed, 40)) for seed in seeds
        ]
        docs = with_conflicting_columns(
            documents(spark, texts, doc_id=seeds), "rule", "stratum", "cutoff"
        )
        return quality_signals(docs).withColumn("label", F.expr("int(doc_id % 10 > 1)"))

    actual = collect_sorted_by_doc_id(
        apply_cutoffs(
            make_labelled_signals(range(1000, 1100)),
            calibrate_cutoffs(make_labelled_signals(range(1000))),
        )
    )
    assert [row["failed_rules"] for row in actual] == [
        ["capital_share"],
        ["symbols_per_word"],
        *[[]] * 8,
    ] * 10
    assert all(row["kept"] == bool(row["label"]) for row in actual)


def test_handles_empty_input(spark):
    signals_df = quality_signals(documents(spark, [])).withColumn("label", F.lit(1))
    cutoffs_df = calibrate_cutoffs(signals_df)
    assert cutoffs_df.count() == apply_cutoffs(signals_df, cutoffs_df).count() == 0
