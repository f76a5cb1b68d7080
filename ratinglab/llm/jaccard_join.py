"""Exact partition-based Jaccard similarity join of shingle sets (Deng, Li, Wen and Feng 2015).

Similar sets differ in at most H shingles. Shingles are hash-partitioned into segments, and each segment is allocated
0, 1 or 2 probe units, H + 1 in total. By the pigeonhole principle, some segment has fewer differing shingles than
units. A set therefore probes for its exact subset in segments with one unit, and also for subsets one deletion away in
segments with two. Each set allocates its units to the shortest posting lists, which avoids boilerplate. Candidates are
verified against the actual shingles.

Three optimizations prune the join without losing matches. Texts that share too few shingles with the rest of the
corpus cannot match and are filtered out. The shared shingle count also bounds the size of any match, so a set only
reads postings with compatible sizes and bounds; pages that share only a template are never compared. Finally, when only
the groups are needed, members of a posting list are first compared with a single pivot, and the full search is then
limited to pairs from different groups, so a million near-duplicates cost a million comparisons.

Texts that pass the count filters but fall just below the similarity threshold are still compared pairwise, using their
sketches. Long posting lists are split into tiles for this step so that they do not overload a single task.

In all functions, rows with the same doc_id form one document that matches whenever any of its texts does, rows with a
null doc_id never match, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.frames import (
    annotate,
    join_lookup,
    temp_column_name,
    broadcast_if_small,
    text_or_empty,
)
from ratinglab.llm.shared_shingles import FREQUENCY_CLASSES, count_shared_shingles
from ratinglab.llm.shingles import SKETCH_WORDS, Similarity, parity_sketches
from ratinglab.llm.text import decode_texts, concat_ranges, run_starts, text_slices
from ratinglab.operators.components import connected_components
from ratinglab.operators.ranking import top_rows_per_group
from ratinglab.sources.scratch import materialize, materialize_all

_LINK = ("left_id", "right_id")
# A component with many postings in a list gets a dedicated partition, which its members skip. The rest share one.
_PART = ["list", "own_part", "part"]
_FEWEST_FOR_OWN_PART = 16
_POSTINGS_PER_TILE = 1024
_SET_COLUMNS = ("set_id", "component", "size", *FREQUENCY_CLASSES)
_SIGNATURES = {
    "band": "bigint",
    "indexed": "boolean",
    "n_segments": "bigint",
    "segment": "bigint",
    "deleted": "boolean",
    "signature": "bigint",
}
# Posting lists per set and band used for the initial pivot comparison. The full search finds any matches they miss.
_FIRST_TRIES = 6


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns (left_id, right_id, overlap, n_union) for pairs of representatives, with the smaller id first, and
    (doc_id, n_shingles, representative) per input row. A set's representative is its smallest doc_id.
    """
    members, sets = _linkable_sets(docs, similarity)
    singletons = sets.withColumn("component", F.col("doc_id"))
    return (
        _verified(_pigeonhole_candidates(singletons, similarity), sets, similarity),
        members,
    )


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id in its connected component."""
    members, sets = _linkable_sets(docs, similarity)
    initial_groups = connected_components(
        _verified(_initial_candidates(sets, similarity), sets, similarity).select(
            *_LINK
        )
    )
    grouped = materialize(
        _with_component(sets.drop(*FREQUENCY_CLASSES), initial_groups, "component"),
        compression="zstd",
    )
    component_texts = grouped.selectExpr("set_id AS id", "component", "text")
    cross_component_counts = count_shared_shingles(
        component_texts, similarity, _total(sets, "size")
    ).withColumnRenamed("id", "set_id")
    remaining_sets = materialize(
        grouped.join(cross_component_counts, "set_id").where(
            _has_enough_shared_shingles(similarity)
        )
    )
    new_edges = _verified(
        _pigeonhole_candidates(remaining_sets, similarity), remaining_sets, similarity
    ).select(*_LINK)
    groups = connected_components(
        initial_groups.union(new_edges).union(
            members.select("doc_id", "representative")
        )
    )
    return _with_component(members, groups, "component_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each similarity group, breaking ties by the text that sorts first.

    All columns are preserved, and rows with a null doc_id are always kept.
    """
    count_col = temp_column_name()
    row_col = temp_column_name()
    representatives = similarity_groups(docs, similarity).where(
        "doc_id <=> component_id"
    )
    id_counts = materialize(
        representatives.groupBy("doc_id").agg(F.count("doc_id").alias(count_col))
    )
    unique_ids = id_counts.where(F.col(count_col) <= 1)
    duplicate_ids = id_counts.where(F.col(count_col) > 1)
    unique_docs = join_lookup(docs, broadcast_if_small(unique_ids), how="left_semi")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = join_lookup(
        docs, broadcast_if_small(duplicate_ids), how="left_semi"
    ).select("doc_id", "text", F.struct("*").alias(row_col))
    return unique_docs.union(
        top_rows_per_group(duplicate_docs, ["doc_id"], ["text"], 1).select(
            f"{row_col}.*"
        )
    )


def _linkable_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its representative, and one text per distinct set that shares enough shingles to match."""

    def compute_digests(texts: pa.Array) -> list:
        hashes, offsets = similarity.hashed_sets(texts)
        return [
            np.diff(offsets),
            [
                hashlib.sha256(hashes[a:b]).digest()[:16]
                for a, b in pairwise(offsets.tolist())
            ],
        ]

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    digests = materialize(
        annotate(texts, lambda: compute_digests, "size bigint, digest binary").drop(
            "text"
        )
    )
    representative = F.min(F.struct("doc_id", "text_hash")).alias("first")
    texts_with_id = texts.where("doc_id IS NOT NULL").selectExpr(
        "doc_id AS id", "doc_id AS component", "text"
    )
    distinct_sets, shared_counts = materialize_all(
        digests.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(representative),
        count_shared_shingles(
            texts_with_id, similarity, _total(digests, "size")
        ).withColumnRenamed("id", "doc_id"),
    )
    members = digests.join(
        distinct_sets.select("digest", "first"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl2(doc_id, coalesce(first.doc_id, doc_id), NULL) AS representative",
    )
    linkable = distinct_sets.select("first.*", "size").join(shared_counts, "doc_id")
    linkable = broadcast_if_small(
        linkable.where(_has_enough_shared_shingles(similarity))
    )
    sets = (
        texts.join(linkable, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
        .drop("text_hash")
    )
    return members, materialize(
        sets.withColumn("set_id", F.monotonically_increasing_id()), compression="zstd"
    )


def _initial_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set with the pivot (highest-typicality member) of a few of its subsets' posting lists."""

    def sample_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            subsets = similarity.signatures(
                *similarity.hashed_sets(batch["text"]), deletions=False
            )
            text_idx, band, n_members, signature = (
                subsets[key] for key in ("text", "band", "n_members", "signature")
            )
            # Take the smallest hashes so that similar sets select the same subsets.
            order = np.lexsort((signature, -np.minimum(n_members, 2), band, text_idx))
            group_starts = run_starts(text_idx, band)
            selected = order[
                concat_ranges(
                    group_starts,
                    np.minimum(subsets["n_segments"][group_starts], _FIRST_TRIES),
                )
            ]
            selected = selected[n_members[selected] > 0]
            yield batch.drop_columns("text").take(text_idx[selected]).append_column(
                "signature", signature[selected]
            )

    typicality = sum(
        F.col(name) * weight for weight, name in enumerate(FREQUENCY_CLASSES, start=1)
    ) / F.col("size")
    scored = sets.select("set_id", typicality.alias("typicality"), "text")
    postings = materialize(
        scored.mapInArrow(
            sample_signatures, "set_id bigint, typicality double, signature bigint"
        )
    )
    pivots = postings.groupBy("signature").agg(
        F.max(F.struct("typicality", "set_id"))["set_id"].alias("other_set_id")
    )
    pairs = postings.join(pivots, "signature").select("set_id", "other_set_id")
    return pairs.where("set_id != other_set_id").distinct()


def _pigeonhole_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate pairs covering all cross-component matches. The larger set probes for the smaller."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            signature_columns = similarity.signatures(
                *similarity.hashed_sets(batch["text"]), deletions=True
            )
            set_columns = {
                name: batch[name].take(signature_columns["text"])
                for name in _SET_COLUMNS
            }
            yield pa.record_batch(
                set_columns | {name: signature_columns[name] for name in _SIGNATURES}
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (dict.fromkeys(_SET_COLUMNS, "bigint") | _SIGNATURES).items()
    )
    signatures = materialize(
        sets.select(*_SET_COLUMNS, "text").mapInArrow(generate_signatures, schema)
    )
    # Subsets and their deletion variants use separate posting lists, distinguished by the lowest bit.
    other_columns = [
        F.col(name).alias(f"other_{name}") for name in ("set_id", "component")
    ]
    # Sets are probed by larger ones, so a set needs no postings if it cannot match a set of its own size.
    indexed = signatures.withColumn(
        "cap", F.expr(_max_match_size_sql(similarity))
    ).where("indexed AND cap >= size")
    postings = indexed.select(
        F.expr("signature ^ bigint(deleted) AS list"), *other_columns, "size", "cap"
    )
    size_bounds = [F.min("size").alias("size"), F.max("cap").alias("cap")]
    posting_counts = postings.groupBy("list", "other_component").agg(
        F.count("*").alias("n"), *size_bounds
    )
    component_stats = posting_counts.withColumn(
        "own_part", F.col("n") >= _FEWEST_FOR_OWN_PART
    )
    component_stats = materialize(
        component_stats.withColumn("part", F.expr("if(own_part, other_component, 0)"))
    )
    n_tiles = F.ceil(F.sum("n") / _POSTINGS_PER_TILE).alias("n_tiles")
    partitions = (
        component_stats.repartition("list")
        .groupBy(*_PART)
        .agg(n_tiles, F.struct(*size_bounds).alias("others"))
    )
    probes = materialize(
        _allocate_probes(signatures, component_stats, similarity)
        .join(partitions, "list")
        .where("NOT (own_part AND part = component) AND size <= others.cap")
        .where(f"others.size <= least(size, {_max_match_size_sql(similarity)})")
        .select(*_PART, "set_id", "n_tiles")
    )
    probed_components = component_stats.join(
        probes.groupBy(*_PART).agg(F.max("n_tiles").alias("n_tiles")), _PART
    )
    members = postings.join(
        probed_components.select(*_PART, "other_component", "n_tiles"),
        ["list", "other_component"],
    )
    return _pairs_in_parts(
        probes.selectExpr(
            *_PART, "set_id", "explode(sequence(0, n_tiles - 1)) AS tile"
        ),
        members.selectExpr(
            *_PART, "other_set_id", "pmod(xxhash64(other_set_id), n_tiles) AS tile"
        ),
        sets,
        similarity,
    )


def _pairs_in_parts(
    reached: DataFrame, members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each set with the members of the posting list partitions it probes, pruning by counts and sketches."""

    def compute_sketches(texts: pa.Array) -> list[list]:
        return [list(parity_sketches(*similarity.hashed_sets(texts)))]

    with_sketches = annotate(sets, lambda: compute_sketches, "sketch array<bigint>")
    profiles = materialize(with_sketches.select(*_SET_COLUMNS, "sketch"))
    members = members.join(
        profiles.toDF(*(f"other_{name}" for name in profiles.columns)), "other_set_id"
    )
    hamming_sql = " + ".join(
        f"bit_count(sketch[{word}] ^ other_sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    return (
        reached.join(profiles, "set_id")
        .join(members, [*_PART, "tile"])
        .where("component != other_component")
        .where(
            _passes_size_filter(similarity)
            & F.expr("other_size < size OR other_set_id < set_id")
        )
        .where(
            f"({hamming_sql}) * {100 + similarity.percent} <= (size + other_size) * {100 - similarity.percent}"
        )
        .select("set_id", "other_set_id")
        .distinct()
    )


def _allocate_probes(
    signatures: DataFrame, component_stats: DataFrame, similarity: Similarity
) -> DataFrame:
    """Select the posting lists each set must probe, given the posting counts per list and component.

    A segment's first unit probes the subset's list. The second also probes the list of deletion variants equal to the
    subset, and the lists of subsets equal to its own deletion variants. A unit's cost is the number of postings from
    other components in those lists. Each set drops its most expensive surplus units, and zero-cost lists are skipped.
    """
    largest_component_aggs = [
        F.max("n").alias("n_main"),
        F.max_by("other_component", "n").alias("main"),
    ]
    list_stats = component_stats.groupBy("list").agg(
        F.sum("n").alias("n"), *largest_component_aggs
    )
    probes_sql = "if(deleted, array((signature, 2)), array((signature, 1), (signature ^ 1 AS signature, 2)))"
    percent = similarity.percent
    max_size_sql = (
        f"least(size, shiftleft(1L, int(band)) - 1, {_max_match_size_sql(similarity)})"
    )
    surplus_units_sql = f"2 * n_segments - (size + {max_size_sql}) * {100 - percent} div {100 + percent} - 1"
    cost_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    return (
        signatures.selectExpr("*", f"inline({probes_sql}) AS (list, first_unit)")
        .join(list_stats, "list")
        .withColumn("cost", F.expr("n - if(component = main, n_main, 0)"))
        .where("cost > 0")
        .withColumns(
            {
                "spare": F.expr(surplus_units_sql),
                "unit": F.expr("explode(sequence(first_unit, 2))"),
            }
        )
        .repartition("set_id", "band")
        .groupBy(*_SET_COLUMNS, "band", "spare", "segment", "unit")
        .agg(
            F.sum("cost").alias("cost"),
            F.expr("collect_list(if(unit = first_unit, list, NULL)) AS lists"),
        )
        .withColumn("place", F.row_number().over(cost_window))
        .where("place > spare")
        .select(*_SET_COLUMNS, F.explode("lists").alias("list"))
    )


def _max_match_size_sql(similarity: Similarity) -> str:
    """Return SQL for the maximum size of a matching set, assuming it contains all of this set's shared shingles."""
    return f"(({' + '.join(FREQUENCY_CLASSES)}) * {100 + similarity.percent} div {similarity.percent} - size)"


def _passes_size_filter(similarity: Similarity) -> Column:
    """Check that the other set is no larger and that the shared shingle counts allow a match."""
    max_overlap = sum(F.least(name, f"other_{name}") for name in FREQUENCY_CLASSES)
    total_size = F.col("size") + F.col("other_size")
    return F.expr("other_size <= size") & (
        (100 + similarity.percent) * max_overlap >= similarity.percent * total_size
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    def init_task():
        exact_set = lru_cache(4)(similarity.exact_set)

        def count_overlap_and_union(
            texts: pa.Array, other_texts: pa.Array
        ) -> np.ndarray:
            pairs = (
                (exact_set(a), exact_set(b))
                for a, b in zip(decode_texts(texts), decode_texts(other_texts))
            )
            return np.array(
                [(overlap := len(a & b), len(a) + len(b) - overlap) for a, b in pairs]
            ).T

        return count_overlap_and_union

    texts = sets.select("set_id", "doc_id", "text")
    # Join the side that may have hot keys last, when the rows are large enough for Spark to detect the skew.
    pairs = candidates.join(texts, "set_id").join(
        texts.toDF("other_set_id", "other_id", "other_text"), "other_set_id"
    )
    return (
        annotate(pairs, init_task, "overlap bigint, n_union bigint", "other_text")
        .where(f"100 * overlap >= {similarity.percent} * n_union")
        .selectExpr(
            "least(doc_id, other_id) left_id",
            "greatest(doc_id, other_id) right_id",
            "overlap",
            "n_union",
        )
    )


def _with_component(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    return rows.join(groups.toDF("doc_id", name), "doc_id", "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )


def _has_enough_shared_shingles(similarity: Similarity) -> Column:
    return 100 * sum(
        F.col(name) for name in FREQUENCY_CLASSES
    ) >= similarity.percent * F.col("size")


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
