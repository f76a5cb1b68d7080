"""Detect benchmark contamination in a training corpus using only DataFrame functions.

    index = build_index(docs)
    report = measure_contamination(index, find_contamination_matches(index, items))
    clean = drop_contaminated(docs, report)

The index can be reused across benchmarks. Matching uses the index's terms, so it ignores case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import join_lookup, broadcast_if_small, text_or_empty
from ratinglab.llm.positional_index import PositionalIndex, find_phrases, extract_terms
from ratinglab.operators.joins import lookup
from ratinglab.sources.scratch import materialize


def find_contamination_matches(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Search the index for sliding windows of the benchmark items (item_id, text).

    Returns text_id, item_id, item_start, start, end and n_inserted.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ``item_start`` is the
    window's first position in the item. A match is exact if ``n_inserted`` is 0 and otherwise has up to ``slop``
    inserted words. Rows with the same item_id form one item, but windows never span rows. Null or empty items have no
    windows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    tokenized = items.select(
        "item_id", extract_terms(text_or_empty()).alias("words")
    ).where("size(words) > 0")
    starts_sql = (
        f"explode(sequence(0, greatest(size(words) - {window}, 0))) AS item_start"
    )
    windows = materialize(
        tokenized.selectExpr("*", starts_sql)
        .groupBy("item_id", F.expr(f"slice(words, item_start + 1, {window}) AS terms"))
        .agg(F.min("item_start").alias("item_start"))
        .withColumn("window_id", F.monotonically_increasing_id())
    )
    # Deduplicate windows shared by several items, such as instructions, so each is searched for only once.
    phrases = materialize(
        windows.groupBy("terms").agg(F.min("window_id").alias("phrase_id"))
    )
    phrase_items = materialize(
        lookup(windows, phrases, "terms").select("phrase_id", "item_id", "item_start")
    )
    matches = lookup(
        materialize(find_phrases(index, phrases, slop)),
        phrase_items,
        "phrase_id",
        "inner",
    )
    return matches.select(
        "text_id", "item_id", "item_start", "start", "end", "n_inserted"
    )


def measure_contamination(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return one row per indexed row with its doc_id, ``n_words`` and coverage by ``matches``.

    - ``hit_spans``, ``n_hit``: the word spans (start, end) covered by exact matches, and their total word count.
    - ``item_ids``: sorted IDs of exactly matched items. An item with a null ID adds to coverage but is not listed.
    - ``near_spans``, ``n_near``: the spans and count of words covered only by matches with insertions.

    Uncontaminated or empty texts get empty arrays and zero counts. An empty index produces no rows.
    """

    def build_coverage_sql(condition: str) -> str:
        spans = f"collect_set(struct(start, end)) FILTER (WHERE {condition})"
        return f"sort_array(array_distinct(flatten(transform({spans}, span -> sequence(span.start, span.end - 1)))))"

    def build_spans_sql(column: str) -> tuple[str, str]:
        starts = f"filter({column}, (word, i) -> NOT get({column}, i - 1) <=> word - 1)"
        ends = f"filter({column}, (word, i) -> NOT get({column}, i + 1) <=> word + 1)"
        spans = (
            f"zip_with({starts}, {ends}, (a, z) -> struct(a AS start, z + 1 AS end))"
        )
        return (
            f"nvl({spans}, array()) AS {column}_spans",
            f"bigint(nvl(array_size({column}), 0)) AS n_{column}",
        )

    coverage = matches.groupBy("text_id").agg(
        F.expr(f"{build_coverage_sql('n_inserted = 0')} AS hit"),
        F.expr(
            f"array_except({build_coverage_sql('n_inserted > 0')}, {build_coverage_sql('n_inserted = 0')}) AS near"
        ),
        F.expr(
            "sort_array(collect_set(item_id) FILTER (WHERE n_inserted = 0)) AS item_ids"
        ),
    )
    joined = index.texts().join(coverage, "text_id", "left")
    item_ids_sql = "nvl(item_ids, array()) AS item_ids"
    return joined.selectExpr(
        "doc_id",
        "n_words",
        *build_spans_sql("hit"),
        item_ids_sql,
        *build_spans_sql("near"),
    )


def drop_contaminated(
    docs: DataFrame, report: DataFrame, max_hit_percent: int = 0
) -> DataFrame:
    """Drop rows where exact matches cover more than ``max_hit_percent`` of the words, preserving all columns.

    ``report`` comes from ``measure_contamination``. Rows with the same doc_id, including null, are all dropped if any
    of them exceeds the threshold.
    """
    rejected_ids = (
        report.where(100 * F.col("n_hit") > max_hit_percent * F.col("n_words"))
        .select("doc_id")
        .distinct()
    )
    return join_lookup(docs, broadcast_if_small(rejected_ids), how="left_anti")
