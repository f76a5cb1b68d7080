"""A trigram inverted index for finding documents that may match a regular expression (based on Cox 2012).

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import text_or_empty
from ratinglab.llm.text import run_starts, text_slices, utf8_bytes
from ratinglab.session import create_local_table

# A text can only match if it contains all the trigrams of at least one alternative.
TrigramQuery = frozenset[frozenset[int]]
# State of one path through a pattern: the trigrams required so far, and the suffix bytes if known.
_MatchState = tuple[frozenset[int], bytes]

_SLICE_BYTES = 2 << 20
# Subpatterns exceeding these limits are treated as wildcards. This adds false positives but no false negatives.
_MAX_ALTERNATIVES = 32
_MAX_CHAR_CLASS_SIZE = 6
_MAX_REPEATS = 3
_MAX_TRIGRAMS = 62


def trigram_query(pattern: str) -> TrigramQuery | None:
    """Build the query satisfied by every ``re.ASCII`` match of the pattern, or return None if no trigram is required.

    This relies on the private parser in ``re``, which is not a stable API. If it is unavailable, the result is also
    None, so callers fall back to a full scan.
    """
    parser = getattr(re, "_parser", None)
    if parser is None:
        return None
    alternatives = {
        required
        for required, _ in _visit_nodes(
            parser.parse(pattern, re.ASCII), {(frozenset(), b"")}
        )
    }
    minimal = frozenset(
        required
        for required in alternatives
        if not any(other < required for other in alternatives)
    )
    return None if frozenset() in minimal else minimal


def build_index(
    docs: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (trigram, doc_ids) for all trigrams, or only those in ``trigram_filter`` for a one-off scan.

    Each trigram gets one row per slice of documents, which keeps the lists of frequent trigrams short and avoids a
    shuffle. Null and empty texts have no postings. Rows with the same doc_id, including null, count as one document.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, trigram_filter is None)
        is_indexed[list(trigram_filter or ())] = True
        for batch in text_slices(batches, _SLICE_BYTES):
            data, offsets = utf8_bytes(pc.ascii_lower(batch["text"]))
            trigrams = (data[:-2].astype(np.int32) << 8 | data[1:-1]) << 8 | data[2:]
            positions = np.flatnonzero(is_indexed.take(trigrams))
            rows = np.searchsorted(offsets, positions, side="right") - 1
            pairs = np.sort(
                (trigrams[positions].astype(np.int64) << 32 | rows)[
                    positions + 3 <= offsets[rows + 1]
                ]
            )
            pairs = pairs[run_starts(pairs)]
            starts = run_starts(pairs >> 32)
            doc_ids = pa.ListArray.from_arrays(
                np.append(starts, len(pairs)), batch["doc_id"].take(pairs & 0xFFFFFFFF)
            )
            yield pa.record_batch(
                {"trigram": (pairs[starts] >> 32).astype(np.int32), "doc_ids": doc_ids}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(build_postings, "trigram int, doc_ids array<bigint>")


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each doc_id that satisfies at least one query, with the matching query names in a ``queries`` column.

    Posting lists are intersected by aggregation: each trigram of an alternative sets one bit, and all bits must be set.
    """
    terms = []
    for name, query in queries.items():
        for alternative_id, required in enumerate(query):
            trigrams = sorted(required)[:_MAX_TRIGRAMS]
            all_bits = (1 << len(trigrams)) - 1
            terms += [
                (trigram, name, alternative_id, 1 << bit, all_bits)
                for bit, trigram in enumerate(trigrams)
            ]
    schema = "trigram int, query string, alternative int, bit bigint, all_bits bigint"
    return (
        index.join(
            F.broadcast(create_local_table(index.sparkSession, terms, schema)),
            "trigram",
        )
        .withColumn("doc_id", F.explode("doc_ids"))
        .groupBy("doc_id", "query", "alternative", "all_bits")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = all_bits")
        .groupBy("doc_id")
        .agg(F.collect_set("query").alias("queries"))
    )


def _visit_nodes(nodes: list[tuple], states: set[_MatchState]) -> set[_MatchState]:
    for opcode, argument in nodes:
        next_states = _visit_node(opcode.name, argument, states)
        states = (
            next_states
            if len(next_states) <= _MAX_ALTERNATIVES
            else _reset_suffixes(states)
        )
    return states


def _visit_node(opcode: str, argument, states: set[_MatchState]) -> set[_MatchState]:
    match opcode, argument:
        case "LITERAL", code:
            return {_extend_state(state, code) for state in states}
        case "IN", members if len(members) <= _MAX_CHAR_CLASS_SIZE and all(
            op.name == "LITERAL" for op, _ in members
        ):
            return {
                _extend_state(state, code) for state in states for _, code in members
            }
        case "BRANCH", (_, branches):
            return set().union(*(_visit_nodes(branch, states) for branch in branches))
        case "SUBPATTERN", (_, added_flags, _, nodes) if not added_flags & re.UNICODE:
            return _visit_nodes(nodes, states)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, nodes):
            return states | _visit_nodes(nodes, states)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            nodes,
        ):
            for _ in range(min(min_repeats, _MAX_REPEATS)):
                states = _visit_nodes(nodes, states)
            return (
                states
                if min_repeats == max_repeats <= _MAX_REPEATS
                else _reset_suffixes(states)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return states
    return _reset_suffixes(states)


def _extend_state(state: _MatchState, code: int) -> _MatchState:
    required, suffix = state
    suffix += chr(code).encode(errors="replace").lower()
    return (
        required
        | {
            int.from_bytes(suffix[start : start + 3])
            for start in range(len(suffix) - 2)
        },
        suffix[-2:],
    )


def _reset_suffixes(states: set[_MatchState]) -> set[_MatchState]:
    return {(required, b"") for required, _ in states}
