"""Find collocations: phrases whose words co-occur far more often than chance, such as names, terms and boilerplate.

best = top_collocations(score_collocations(build_phrase_graph(docs)))
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.de_bruijn import PhraseGraph
from ratinglab.operators.joins import enrich
from ratinglab.operators.ranking import with_row_numbers
from ratinglab.sources.scratch import materialize, materialize_all


def score_collocations(graph: PhraseGraph, subsumption_percent: int = 100) -> DataFrame:
    """Score each phrase of two or more words by its minimum lift over all split points.

    Splitting a phrase with ``count`` occurrences after ``cut`` words gives parts that occur ``left_count`` and
    ``right_count`` times among the language's ``n_lang`` words. The ``score`` is
    floor(1000 * count * n_lang / (left_count * right_count)), exact for counts below 10^17. Ties go to the first split.

    A phrase is excluded as subsumed if a longer phrase containing it has at least ``subsumption_percent`` of its count.
    The ``phrase_counts`` columns are preserved. An empty graph produces no rows.
    """
    counts = materialize(graph.phrase_counts())
    phrases = counts.where("n_words >= 2")
    # Checking one-word extensions is enough: any subsuming phrase contains one that is at least as frequent.
    subphrases_sql = f"explode(array({_first_words_sql('n_words - 1')}, {_last_words_sql('n_words - 1')})) AS phrase"
    extensions = phrases.where("n_words > 2").selectExpr(
        "lang", subphrases_sql, "count"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("extended")
    )
    candidates = phrases.join(max_extension_counts, ["lang", "phrase"], "left").where(
        f"extended IS NULL OR 100 * {_to_decimal_sql('extended')} < {subsumption_percent} * {_to_decimal_sql('count')}"
    )
    splits, lang_totals = materialize_all(
        candidates.selectExpr(
            *counts.columns, "explode(sequence(1, n_words - 1)) AS cut"
        ),
        counts.where("n_words = 0").selectExpr("lang", "count AS n_lang"),
    )
    splits = splits.selectExpr(
        "*",
        f"{_first_words_sql('cut')} AS left",
        f"{_last_words_sql('n_words - cut')} AS right",
    )
    count_lookups = [
        (
            counts.selectExpr("lang", f"phrase AS {side}", f"count AS {side}_count"),
            ["lang", side],
        )
        for side in ("left", "right")
    ]
    score_sql = f"({_to_decimal_sql('count')} * {_to_decimal_sql('n_lang')} * 1000) div ({_to_decimal_sql('left_count')} * {_to_decimal_sql('right_count')})"
    return (
        enrich(splits, (lang_totals, "lang"), *count_lookups)
        .groupBy(*counts.columns, "n_lang")
        .agg(
            F.expr(
                f"min(struct({score_sql} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .select(*counts.columns, "n_lang", "weakest.*")
    )


def top_collocations(scored: DataFrame, n: int = 2000) -> DataFrame:
    """Return the top ``n`` phrases per language with their ``rank``, by score, then count, then phrase byte order."""
    ranked = with_row_numbers(
        scored, [F.desc("score"), F.desc("count"), "phrase"], "rank", by=["lang"]
    )
    return ranked.where(F.col("rank") <= n)


def _first_words_sql(n: str) -> str:
    return f"substring_index(phrase, ' ', {n})"


def _last_words_sql(n: str) -> str:
    return f"substring_index(phrase, ' ', -({n}))"


def _to_decimal_sql(column: str) -> str:
    return f"cast({column} AS decimal(17, 0))"
