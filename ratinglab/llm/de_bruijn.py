"""Compute exact counts of all frequent phrases up to a maximum length using a weighted de Bruijn graph.

Only the highest-order n-grams are counted in the text. Each is an edge from its prefix node to its suffix node. A
node's count is the total weight of its outgoing edges plus the number of text segments that end with it. The nodes are
in turn the edges of the next lower-order graph, so the same sum gives all lower-order counts, down to the total word
count.

Edges and segment-final n-grams are pre-aggregated within each task and then globally sorted by their words. This makes
a node's edges adjacent and spreads those of a very frequent node over as many tasks as needed. Counts are summed in a
streaming pass over the sorted rows, and rare phrases are then pruned. Finally, frequent edges that always follow one
another are compacted into paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import text_or_empty
from ratinglab.llm.gram_sort import GRAMS_PER_BATCH, reduce_sorted_grams
from ratinglab.llm.text import (
    binary_column,
    split_byte_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    utf8_bytes,
)
from ratinglab.sources.scratch import discard, materialize, materialize_and_observe

# Phrase delimiters end a text segment, and phrases never span segments. Word delimiters only separate words.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"
_UNDETERMINED_LANGUAGE = "und"


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted de Bruijn graph of frequent phrases, with ``order`` words per edge.

    ``paths`` (lang, phrase, n_words, count) holds the maximal paths in which each edge always follows the previous one,
    such as a full line of boilerplate. ``nodes`` has the same columns for the shorter phrases, excluding the internal
    nodes of paths. The count of the empty phrase is the language's total word count.
    """

    order: int
    paths: DataFrame
    nodes: DataFrame

    def phrase_counts(self) -> DataFrame:
        """Return all frequent phrases of up to ``order`` words as (lang, phrase, n_words, count, path_words).

        ``path_words`` is the length of the path containing the phrase as an edge or internal node, or null if none does.
        """
        edges = self.paths.selectExpr(
            "lang",
            "count",
            "bigint(n_words) AS path_words",
            "split(phrase, ' ') AS words",
        )
        edges = edges.selectExpr(
            "*", f"explode(sequence(1, size(words) - {self.order - 1})) AS place"
        )
        # Every edge except the first starts at an internal node.
        spans = edges.selectExpr(
            "*",
            f"explode(sequence({self.order} - int(place > 1), {self.order})) AS n_words",
        )
        path_phrases = spans.withColumn(
            "phrase", F.expr("array_join(slice(words, place, n_words), ' ')")
        )
        return self.nodes.unionByName(
            path_phrases.drop("words", "place"), allowMissingColumns=True
        )


def build_phrase_graph(
    docs: DataFrame, order: int = 5, min_count: int = 100
) -> PhraseGraph:
    """Count phrases of up to ``order`` words per ``lang`` and keep those with at least ``min_count`` occurrences.

    Each full text is lowercased (ASCII only), split into segments on ``.,;:!?`` and line breaks, and tokenized on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted. A null lang becomes ``und``. Null or
    empty texts and other columns are ignored. Empty input produces an empty graph.
    """
    if order < 2 or min_count < 1:
        raise ValueError(
            "An edge needs at least two words, and a phrase at least one occurrence."
        )

    label = F.url_encode(
        F.coalesce(F.col("lang").cast("string"), F.lit(_UNDETERMINED_LANGUAGE))
    ).cast("binary")
    partial_counts = reduce_sorted_grams(
        docs.select(label.alias("label"), text_or_empty().alias("text")),
        partial(_count_ngrams, order=order),
        partial(_count_frequent_nodes, order=order, min_count=min_count),
    )
    frequent = (
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )
    counts = frequent.selectExpr(
        "split(string(gram), ' ') AS parts", "count"
    ).selectExpr(
        "url_decode(parts[0]) AS lang",
        "array_join(slice(parts, 2, size(parts) - 2), ' ') AS phrase",
        "size(parts) - 2 AS n_words",
        "count",
    )
    return _compact_graph(materialize(counts), order)


def _count_ngrams(
    labels: pa.Array, texts: pa.Array, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted, distinct n-grams with counts: those of ``order`` words and shorter ones that end a segment.

    An n-gram is encoded as a language label and its words, each followed by a space, so that it sorts immediately
    before its extensions.
    """
    words, encoded_words = split_byte_words(
        pc.ascii_lower(texts), _PHRASE_DELIMITERS + _WORD_DELIMITERS
    )
    segment_ids = np.searchsorted(
        np.flatnonzero(np.isin(np.arange(256), list(_PHRASE_DELIMITERS))[words.codes]),
        words.starts,
    )
    n_remaining = np.cumsum(np.bincount(segment_ids))[segment_ids] - np.arange(
        len(segment_ids)
    )
    (label_ranks, label_vocab), (word_ranks, word_vocab) = _rank_dictionary(
        labels.dictionary_encode()
    ), _rank_dictionary(encoded_words)
    columns = [(label_ranks[offsets_to_segment_ids(words.offsets)], label_vocab)]
    columns += [
        (np.roll(word_ranks, -shift) * (n_remaining > shift), word_vocab)
        for shift in range(order)
    ]
    keys = np.zeros(len(word_ranks), np.int64)
    for column, vocabulary in columns:
        if (int(keys.max(initial=0)) + 1) * len(vocabulary) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(vocabulary) + column
    sort_indices = np.argsort(keys)
    group_starts = run_starts(keys[sort_indices])
    positions = sort_indices[group_starts]
    counts = np.diff(group_starts, append=len(keys))
    for batch_start in range(0, len(positions), GRAMS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + GRAMS_PER_BATCH)
        tokens = (
            vocabulary.take(column[positions[batch_slice]])
            for column, vocabulary in columns
        )
        yield pa.record_batch(
            {
                "gram": pc.binary_join_element_wise(*tokens, b""),
                "count": counts[batch_slice],
            }
        )


def _rank_dictionary(encoded: pa.DictionaryArray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's 1-based sort rank and the space-terminated values indexed by rank. Entry 0 is empty."""
    terminated = pc.binary_join_element_wise(
        encoded.dictionary.cast(pa.binary()), b"", b" "
    )
    sort_indices = pc.sort_indices(terminated).to_numpy()
    ranks = np.argsort(sort_indices).astype(np.int32) + 1
    return ranks[encoded.indices.to_numpy()], pa.concat_arrays(
        [pa.array([b""]), terminated.take(sort_indices)]
    )


def _count_frequent_nodes(
    grams: pa.Array, weights: np.ndarray, order: int, min_count: int
) -> pa.RecordBatch:
    """Count the frequent nodes of every order in a batch of sorted n-grams.

    Nodes at the batch boundaries may continue in adjacent batches, so their partial counts are also returned.
    """
    data, offsets = utf8_bytes(grams)
    word_starts = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    words = binary_column(data, word_starts)
    label_indices = np.searchsorted(word_starts, offsets)
    lengths = np.diff(label_indices) - 1
    # Length in words of the common prefix with the previous n-gram, or -1 if the language differs.
    prefix_lengths = np.full(len(weights), -1)
    rows = np.arange(1, len(weights))
    for depth in range(order + 1):
        rows = rows[np.minimum(lengths[rows], lengths[rows - 1]) >= depth]
        is_match = pc.equal(
            words.take(label_indices[rows] + depth),
            words.take(label_indices[rows - 1] + depth),
        )
        rows = rows[is_match.to_numpy(zero_copy_only=False)]
        prefix_lengths[rows] = depth
    results, out_weights = [], np.zeros_like(weights)
    for depth in range(order, -1, -1):
        nodes = np.flatnonzero(prefix_lengths < depth)
        counts = np.add.reduceat(out_weights + weights * (lengths == depth), nodes)
        out_weights = np.zeros_like(weights)
        out_weights[nodes] = counts
        mask = counts >= min_count
        mask[[0, -1]] = counts[[0, -1]] > 0
        results.append(
            [
                offsets[nodes[mask]],
                word_starts[label_indices[nodes[mask]] + depth + 1],
                counts[mask],
            ]
        )
    starts, ends, counts = np.hstack(results)
    node_grams = binary_column(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
    return pa.record_batch({"gram": node_grams.cast(pa.binary()), "count": counts})


def _compact_graph(counts: DataFrame, order: int) -> PhraseGraph:
    """Merge edges across unary nodes, where one incoming and one outgoing edge each carry the node's full count.

    All edges on such a path have the same weight, so pruning rare edges beforehand cannot truncate it.
    """
    edges = counts.where(f"n_words = {order}")
    nodes = counts.where(f"n_words = {order - 1}")
    endpoints = edges.selectExpr(
        "lang",
        "count",
        f"""stack(2,
            substring_index(phrase, ' ', {1 - order}), phrase, NULL,
            substring_index(phrase, ' ', {order - 1}), NULL, phrase) AS (phrase, arriving, leaving)""",
    )
    adjacency = materialize(
        nodes.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("lang", "phrase", "count")
        .agg(*(F.max(name).alias(name) for name in ("n_words", "arriving", "leaving")))
        .where("n_words IS NOT NULL")
    )
    is_unary = F.expr("arriving IS NOT NULL AND leaving IS NOT NULL")
    ranked_edges = _rank_in_paths(
        adjacency.where(is_unary).selectExpr(
            "lang", "leaving AS phrase", "arriving AS head"
        )
    )
    step_sql = "struct(place, if(place IS NULL, phrase, substring_index(phrase, ' ', -1)) AS words)"
    paths = (
        edges.join(ranked_edges, ["lang", "phrase"], "left")
        .groupBy("lang", F.coalesce("head", "phrase").alias("first_edge"), "count")
        .agg(F.expr(f"sort_array(collect_list({step_sql})).words AS steps"))
        .selectExpr(
            "lang",
            "array_join(steps, ' ') AS phrase",
            f"size(steps) + {order - 1} AS n_words",
            "count",
        )
    )
    other_nodes = counts.where(f"n_words < {order - 1}").union(
        adjacency.where(~is_unary).select(*counts.columns)
    )
    return PhraseGraph(order, materialize(paths), other_nodes)


def _rank_in_paths(edges: DataFrame) -> DataFrame:
    """Use pointer jumping to find the first edge of each edge's path (``head``) and its offset from it (``place``).

    Input edges (lang, phrase) have their predecessor in ``head``. Each iteration doubles the distance to ``head``.
    Every path occurs in full in some text segment, so it is bounded by that segment's length and cannot be a cycle.
    """
    ranked = materialize(edges.withColumn("place", F.lit(1)))
    while True:
        ancestors = ranked.selectExpr(
            "lang", "phrase AS head", "head AS next_head", "place AS distance"
        )
        updated = ranked.join(ancestors, ["lang", "head"], "left").selectExpr(
            "lang",
            "phrase",
            "nvl(next_head, head) AS head",
            "place + nvl(distance, 0) AS place",
            "distance AS jump",
        )
        previous, (ranked, (n_updated,)) = ranked, materialize_and_observe(
            updated, F.count("jump")
        )
        discard(previous)
        if not n_updated:
            return ranked.drop("jump")
