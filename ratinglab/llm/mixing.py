"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrame functions.

    mixed = repeat_documents(plan_mix(docs, weights))

Documents are only aggregated and then joined to one row per source, so no task has to hold an entire source. The source
table also stays in Spark, so it can have high cardinality, such as one row per web host. Null is a regular source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.hashing import uniform
from ratinglab.llm.frames import join_lookup, temp_column_name, text_or_empty
from ratinglab.llm.text import WORD_PATTERN
from ratinglab.operators.ranking import with_row_numbers
from ratinglab.sources.scratch import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the ``sample_copy_counts`` columns to every (doc_id, text, source) row. Empty input gives empty output.

    ``weights`` is a (source, weight) table with one row per source, or a list assigned to the sources round-robin.
    """
    sizes = source_sizes(docs)
    if isinstance(weights, DataFrame):
        weighted_sources = join_lookup(
            sizes, weights.select("source", "weight"), "source"
        )
    else:
        weighted_sources = with_cyclic_weights(sizes, weights)
    return sample_copy_counts(
        docs, source_targets(weighted_sources, share, max_repeats), seed
    )


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total word count per ``source`` as ``source_size``, including duplicate rows."""
    return materialize(
        docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    )


def with_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``weights``, in code-point order with the null source last."""
    numbered = with_row_numbers(sizes, [F.col("source").asc_nulls_last()])
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("place")


def source_targets(
    sizes: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Allocate ``share`` times the total word count across (source, source_size, weight) by weight, as ``target``.

    Each target is capped at ``max_repeats`` times the source size. The excess is redistributed by weight until no
    source exceeds its cap or all are capped. A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    sources = materialize(sizes.select("source", "source_size", weight.alias("weight")))
    # The allocation per unit of weight never decreases, and each increase caps at least one more source until convergence.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * words_per_weight)
        remaining = share * F.sum("source_size") - max_repeats * F.sum(
            F.when(is_capped, F.col("source_size")).otherwise(0)
        )
        next_estimate, n_capped = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight")))),
            F.count_if(is_capped),
        ).first()
        if next_estimate is None or n_capped == prev_n_capped:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, next_estimate)
        prev_n_capped = n_capped


def sample_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    With rate = target / source_size, ``copies`` is floor(rate), plus one with probability equal to the fractional part.
    Sampling uses a hash of the seed, doc_id and text, so it is deterministic across reruns, task retries and duplicate
    rows. A null or empty text has size 0. A source with no words or no target gets no copies.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Compute the size and random value before the join so the text column can be pruned unless the caller selects it.
    size_col = temp_column_name()
    random_col = temp_column_name()
    sized_docs = docs.withColumns(
        {
            size_col: word_count(),
            random_col: uniform(F.lit(seed), "doc_id", text_or_empty()),
        }
    )
    copies = F.floor(rate) + (F.col(random_col) < rate - F.floor(rate)).cast("bigint")
    return (
        join_lookup(sized_docs, targets, "source")
        .withColumns({"size": F.col(size_col), "copies": copies})
        .drop(size_col, random_col)
    )


def repeat_documents(mix_plan: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times, with a 1-based ``copy`` number."""
    return mix_plan.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )
