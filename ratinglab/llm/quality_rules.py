"""Rule-based quality filtering with statistically guaranteed cutoffs, built only on DataFrame functions.

    signals = quality_signals(docs)
    cutoffs = calibrate_cutoffs(attach(signals, labels, how="inner"))
    results = apply_cutoffs(signals, cutoffs)

Cutoffs are chosen by hypothesis tests on a labelled holdout ("Learn then Test", Angelopoulos et al. 2021), so that
with high confidence their false rejection rate stays within a given limit in every stratum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.frames import (
    join_lookup,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from ratinglab.llm.text import WORD_PATTERN
from ratinglab.sources.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two signals exceeds a cutoff between ``strictest`` and ``loosest``."""

    name: str
    numerator: str
    denominator: str
    strictest: float
    loosest: float

    def value(self) -> Column:
        """Return the ratio, or 0 if the denominator is zero."""
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))

    def cutoffs(self, steps: int) -> list[float]:
        """Return the grid of candidate cutoffs, strictest first. The grid is fixed before any label is seen."""
        return [
            self.strictest + (self.loosest - self.strictest) * step / steps
            for step in range(steps + 1)
        ]


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", 0.02, 1.0),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.05, 0.8),
    Rule("repeated_word_share", "n_repeat_words", "n_words", 0.05, 0.3),
    Rule("capital_share", "n_capitals", "word_chars", 0.1, 0.8),
    Rule("mean_word_length", "word_chars", "n_words", 7.0, 16.0),
)


def quality_signals(
    docs: DataFrame, window: int = 8, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add the signal columns used by the rules, computed over the full text, and the result of the two fixed rules.

    - ``n_words``, ``word_chars``: words (split on ASCII whitespace) and their total length in code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram of ``window`` words that occurs more than once.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.

    A null or empty text has counts of 0 and fails. Duplicate rows get equal signals, and empty input produces empty
    output.
    """
    text = text_or_empty()

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words, window),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = with_struct_fields(
        docs,
        _evaluate_once(
            all_words,
            lambda words: _evaluate_once(
                all_lines, lambda lines: build_signals(words, lines)
            ),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    steps: int = 32,
) -> DataFrame:
    """Choose cutoffs from a random sample of documents with their signals and ``label`` (1 good, 0 bad).

    With the given ``confidence``, in all strata simultaneously, the combined rules reject at most
    ``max_false_rejection`` of the good documents that pass the fixed rules. All rules are tightened together along
    their grids, and each step is certified by an exact binomial test. The steps are nested, so testing from the loosest
    only needs a Bonferroni correction for the number of strata; with four strata, 72 good documents can be enough.
    Any cutoff looser than a certified step is also safe, so each rule picks the safe cutoff that maximises bad minus
    good rejections, breaking ties by the loosest.

    Returns one row per stratum and rule with its ``cutoff`` and test statistics. A rule that cannot be certified, or
    would not help, gets no row and is disabled. Rows with a null label are ignored; null is a stratum like any other.
    """
    grids = F.create_map(
        *(
            part
            for rule in rules
            for part in (F.lit(rule.name), F.lit(rule.cutoffs(steps)))
        )
    )
    values = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.value()))
    )
    exceeded = F.transform_values(
        values, lambda rule, x: F.size(F.filter(grids[rule], lambda cutoff: x > cutoff))
    )
    # Each document gets an extra row with a null rule, which represents all rules combined.
    combined = "array(struct(NULL AS key, array_max(map_values(exceeded)) AS value))"
    rejection_counts = materialize(
        holdout.where("label IS NOT NULL AND NOT base_failed")
        .select(F.col(stratum).alias("stratum"), "label", exceeded.alias("exceeded"))
        .selectExpr(
            "stratum",
            "label",
            f"inline(concat(map_entries(exceeded), {combined})) AS (rule, n_exceeded)",
        )
        .groupBy("stratum", "rule", "n_exceeded")
        .agg(
            F.expr("count_if(label = 1) AS good"), F.expr("count_if(label != 1) AS bad")
        )
        .selectExpr("*", f"explode(sequence(0, {steps})) AS step")
        .groupBy("stratum", "rule", "step")
        .agg(
            F.expr("sum(good) AS n_good"),
            F.expr("sum(if(n_exceeded > step, good, 0)) AS good_rejected"),
            F.expr("sum(if(n_exceeded > step, bad, 0)) AS bad_rejected"),
        )
    )
    alpha = (1 - confidence) / max(
        rejection_counts.where("rule IS NULL AND step = 0").count(), 1
    )
    should_test = F.col("rule").isNull() & (
        F.col("good_rejected") < max_false_rejection * F.col("n_good")
    )
    p_value = F.when(
        should_test,
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
    )
    # These windows process at most ``steps + 1`` rows per stratum and rule.
    certified = F.when(F.col("p_value") <= alpha, F.struct("step", "p_value"))
    rank_window = Window.partitionBy("stratum", "rule").orderBy(
        F.expr("good_rejected - bad_rejected"), F.desc("step")
    )
    return materialize(
        rejection_counts.withColumn("p_value", p_value)
        .withColumn("certified", F.min(certified).over(Window.partitionBy("stratum")))
        .where(
            "rule IS NOT NULL AND step >= certified.step AND bad_rejected > good_rejected"
        )
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "cutoff": grids[F.col("rule")][F.col("step")],
            }
        )
        .where("place = 1")
        .select(
            "stratum",
            "rule",
            "cutoff",
            "n_good",
            "good_rejected",
            "bad_rejected",
            "certified.p_value",
        )
    )


def apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to documents with signals.

    A value equal to its cutoff passes. In a stratum without cutoffs only the fixed rules apply.
    """
    map_column = temp_column_name()
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        map_column
    )
    per_stratum = materialize(
        cutoffs.groupBy(F.col("stratum").alias(stratum)).agg(cutoff_map)
    )
    failures = [
        F.when(rule.value() > F.try_element_at(map_column, F.lit(rule.name)), rule.name)
        for rule in rules
    ]
    flagged = join_lookup(signals, per_stratum, stratum).withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop(map_column)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability P(X <= successes), summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_p0 = trials * math.log1p(-probability)
    state = F.aggregate(
        F.sequence(F.lit(1), successes),
        F.struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return F.exp(F.when(successes > 0, state["total"]).otherwise(log_p0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for each element."""
    return F.transform(F.array(value), func)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting finds the duplicates in O(n log n) instead of O(n^2)."""
    positions = F.sequence(F.lit(1), F.size(words) - (window - 1))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_ngrams, index - 1)["run"],
                F.get(sorted_ngrams, index + 1)["run"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.arrays_zip(ngrams.alias("run"), positions.alias("place"))
        )
        n_repeated = _evaluate_once(
            _evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    all_ngrams = F.transform(
        positions, lambda position: F.concat_ws(" ", F.slice(words, position, window))
    )
    return F.when(
        F.size(words) > window, _evaluate_once(all_ngrams, count_repeated_words)
    ).otherwise(0)
