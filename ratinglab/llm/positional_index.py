"""A positional inverted index with phrase and proximity search, built only on DataFrame functions.

The index is partitioned by document: each task sorts the postings of its own texts by term and stores them as one
segment. This avoids shuffling the postings and spreads the posting list of a very frequent term across all segments.

A search subtracts each term's offset in the phrase from the positions in its posting list, then intersects the lists,
starting with the two shortest. The long lists of frequent terms are then read only around the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.frames import text_or_empty
from ratinglab.operators.joins import lookup, prefilter_by_keys
from ratinglab.sources.scratch import discard, materialize
from ratinglab.sources.versions import load_tables, save_tables

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_TERM = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Every text ends with a sentinel posting for the empty term, whose position is the text's word count.
_END_TERM = ""
_POSTING_COLUMNS = ["text_id", "position", "term"]
# A candidate's origin is where an exact match would start, given the position of the rarest term (the anchor).
_CANDIDATE_COLUMNS = ["phrase_id", "text_id", "origin"]
_REGION_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index made of ``postings`` (term, text_id, position, doc_id) and a ``lexicon`` (term, frequency).

    A text_id identifies one indexed row, and word positions are zero-based. Only a text's last posting has the doc_id.
    """

    postings: DataFrame
    lexicon: DataFrame

    def texts(self) -> DataFrame:
        """Return (text_id, doc_id, n_words) for every indexed row."""
        end_postings = self.postings.where(F.col("term") == _END_TERM)
        return end_postings.selectExpr(
            "text_id", "doc_id", "bigint(position) AS n_words"
        )

    def save(self, path: str) -> None:
        """Save the index as a new version under ``path``, so that later benchmarks need not rescan the corpus."""
        save_tables({"postings": self.postings, "lexicon": self.lexicon}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the latest version of the index from ``path``."""
        return cls(**load_tables(spark, path))


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms, lowercasing only A-Z."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TERM), 0), _lower_ascii)


def build_index(docs: DataFrame) -> PositionalIndex:
    """Index every word of every row (doc_id, text); other columns are ignored.

    Each row is indexed as a separate text, even if its doc_id is null or duplicated. A null or empty text has no
    words, and empty input produces an empty index.
    """
    words = F.array_append(
        F.regexp_extract_all(text_or_empty(), F.lit(_TERM), 0), _END_TERM
    )
    tokenized = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("text_id"), words.alias("words")
    )
    postings = tokenized.select(
        "doc_id", "text_id", F.posexplode("words").alias("position", "word")
    ).select(
        _lower_ascii(F.col("word")).alias("term"),
        "text_id",
        "position",
        F.when(F.col("word") == _END_TERM, F.col("doc_id")).alias("doc_id"),
    )
    # Postings only need to be clustered by term, and a single integer sort key lets Spark use a radix sort.
    clustered = materialize(
        postings.sortWithinPartitions(F.hash("term").bitwiseAND(0xFFFFFF))
    )
    return PositionalIndex(
        clustered,
        materialize(clustered.groupBy("term").agg(F.count("*").alias("frequency"))),
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return all matches of the phrases (phrase_id, terms) as (phrase_id, text_id, start, end, n_inserted).

    A match is a minimal span of words (``end`` exclusive) that contains the terms in order, with at most ``slop``
    other words between them in total. It is an exact match if ``n_inserted`` is 0. Matches may overlap. Phrase ids
    must be unique, and a phrase without terms matches nothing.
    """
    if slop < 0:
        raise ValueError("The slop cannot be negative.")
    plans = materialize(_sort_terms_by_frequency(phrases, index.lexicon))
    rarest_terms = plans.selectExpr("explode(slice(words.term, 1, 2)) AS term")
    rare_postings = materialize(
        prefilter_by_keys(
            index.postings.select(*_POSTING_COLUMNS), rarest_terms, "term"
        )
    )
    candidates = materialize(_match_two_rarest_terms(plans, rare_postings, slop))
    discard(rare_postings)
    return _shortest_matches(
        _find_candidate_postings(
            lookup(candidates, plans, "phrase_id", "inner"), index.postings, slop
        ),
        slop,
    )


def _lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII words."""
    translated = F.translate(
        word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    is_ascii = F.octet_length(word) == F.length(word)
    return (
        F.when(is_ascii, F.lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


def _sort_terms_by_frequency(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Collect each phrase's ``words`` (frequency, offset, term), rarest first. Drop phrases with an unindexed term."""
    phrase_terms = phrases.selectExpr(
        "phrase_id", "posexplode(terms) AS (offset, term)"
    )
    frequencies = materialize(
        lexicon.join(phrase_terms.select("term").distinct(), "term", "left_semi")
    )
    return (
        lookup(phrase_terms, frequencies.where(F.col("term") != _END_TERM), "term")
        .groupBy("phrase_id")
        .agg(
            F.expr("sort_array(collect_list(struct(frequency, offset, term))) AS words")
        )
        .where("words[0].frequency IS NOT NULL")
        .selectExpr(
            "phrase_id", "words", "words[0].offset AS anchor", "size(words) AS length"
        )
    )


def _match_two_rarest_terms(
    plans: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find the candidates where a phrase's two rarest terms both occur. A one-term phrase uses its term twice."""
    pairs = plans.selectExpr(
        "phrase_id",
        "anchor",
        "words[0].term AS term",
        "nvl(get(words, 1), words[0]) AS second",
    )
    anchor_hits = lookup(postings, materialize(pairs), "term", "inner").selectExpr(
        "phrase_id",
        "text_id",
        "position - anchor AS origin",
        "anchor",
        "second.offset",
        "second.term",
    )
    return (
        _allowed_positions(anchor_hits, slop)
        .join(postings, _POSTING_COLUMNS, "left_semi")
        .select(*_CANDIDATE_COLUMNS)
        .distinct()
    )


def _find_candidate_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find the allowed positions where each candidate's terms occur. Only regions near a candidate are shuffled."""
    first, last = (
        f"shiftright({position}, {_REGION_BITS})"
        for position in (f"origin - {slop}", f"end + {slop}")
    )
    spans = candidates.selectExpr("text_id", "origin", "origin + length - 1 AS end")
    regions = spans.selectExpr(
        "text_id", f"explode(sequence({first}, {last})) AS region"
    )
    with_region = postings.select(
        *_POSTING_COLUMNS, F.shiftright("position", _REGION_BITS).alias("region")
    )
    allowed = _allowed_positions(
        candidates.selectExpr(*_CANDIDATE_COLUMNS, "anchor", "length", "inline(words)"),
        slop,
    )
    return allowed.join(
        prefilter_by_keys(with_region, regions, ["text_id", "region"]),
        _POSTING_COLUMNS,
        "left_semi",
    )


def _allowed_positions(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per allowed ``position``: its offset, moved away from the anchor by ``shift``."""
    shifted = terms.selectExpr(
        "*", f"explode(sequence(0, if(offset = anchor, 0, {slop}))) AS shift"
    )
    return shifted.selectExpr(
        "*", "origin + offset + if(offset < anchor, -shift, shift) AS position"
    )


def _shortest_matches(candidate_postings: DataFrame, slop: int) -> DataFrame:
    """Find minimal matches by extending each anchor both ways, greedily taking the next term's nearest position."""

    def extend_match(step_expr: str) -> Column:
        return F.expr(
            f"""aggregate(
                sort_array(collect_list(struct({step_expr} AS step, shift))),
                struct(0 AS step, 0 AS shift),
                (here, place) -> if(place.step = here.step + 1 AND place.shift >= here.shift, place, here))"""
        )

    # One of these spans can only contain another if they share a start or an end.
    return (
        candidate_postings.repartition("phrase_id", "text_id")
        .groupBy(*_CANDIDATE_COLUMNS, "anchor", "length")
        .agg(
            extend_match("anchor - offset").alias("left"),
            extend_match("offset - anchor").alias("right"),
        )
        .where(
            f"left.step + right.step = length - 1 AND left.shift + right.shift <= {slop}"
        )
        .groupBy(
            "phrase_id", "text_id", "length", F.expr("origin - left.shift AS start")
        )
        .agg(F.expr("min(origin + length + right.shift) AS end"))
        .groupBy("phrase_id", "text_id", "length", "end")
        .agg(F.max("start").alias("start"))
        .selectExpr(
            "phrase_id", "text_id", "start", "end", "end - start - length AS n_inserted"
        )
    )
