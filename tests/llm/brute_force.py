"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from ratinglab.matrix.arrays import splitmix_hash
from tests.llm.support import split_words

START, END = ("start",), ("end",)


class KneserNey:
    """Interpolated modified Kneser-Ney language model, using the textbook recursion over dictionaries."""

    def __init__(self, texts: Iterable[str | None], order: int):
        raw_counts = Counter()
        for text in texts:
            tokens = (START, *split_words(text, lower=True), END)
            raw_counts.update(
                tokens[i : i + n]
                for n in range(1, order + 1)
                for i in range(len(tokens) - n + 1)
            )
        del raw_counts[(START,)]
        continuations = Counter(gram[1:] for gram in raw_counts)
        self.order = order
        self.unigrams = {
            gram[0]: count for gram, count in raw_counts.items() if len(gram) == 1
        }
        self.counts = {
            g: raw_counts[g] if len(g) == order or g[0] == START else continuations[g]
            for g in raw_counts
        }
        self.discounts = {n: self._estimate(n) for n in range(1, order + 1)}
        self.totals, self.freed = Counter(), Counter()
        for gram, count in self.counts.items():
            self.totals[gram[:-1]] += count
            self.freed[gram[:-1]] += self.discounts[len(gram)][min(count, 3)]

    def _estimate(self, n: int) -> list[float]:
        t = Counter(count for gram, count in self.counts.items() if len(gram) == n)
        if all(t[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, gram: tuple) -> float:
        lower_order_prob = (
            self.probability(gram[1:])
            if len(gram) > 1
            else 1 / (len(self.unigrams) + 1)
        )
        count = self.counts.get(gram, 0)
        total = self.totals[gram[:-1]]
        discounted_count = count - self.discounts[len(gram)][min(count, 3)]
        return (
            (discounted_count + self.freed[gram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return (n_tokens, n_known, unigram log10 probability, model log10 probability)."""
        tokens = (START, *split_words(text, lower=True), END)
        counts = [self.unigrams.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.unigrams.values()) + 0.1 * (len(self.unigrams) + 1)
        grams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            sum(math.log10(self.probability(g)) for g in grams),
        )


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def assert_valid_packing(
    pieces: list[dict], docs: Iterable[tuple[int, str | None]], length: int = 1024
) -> None:
    """Assert that the pieces, in sequence order, cover each document once and only the last sequence can be short."""
    expected = defaultdict(list)
    for doc_id, text in docs:
        expected[doc_id].append(
            np.array(
                [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0],
                "<u4",
            )
        )
    packed_docs, global_offset = [], 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(global_offset, length)
        assert 0 < piece["length"] <= length - piece["offset"]
        global_offset += piece["length"]
        if piece["start"] == 0:
            packed_docs.append([])
        assert piece["start"] == sum(previous["length"] for previous in packed_docs[-1])
        packed_docs[-1].append(piece)
    for doc_pieces in packed_docs:
        candidates = expected[doc_pieces[0]["doc_id"]]
        matches = [
            sum(p["length"] for p in doc_pieces) == len(ids)
            and all(
                p["doc_tokens"] == len(ids) and p["doc_id"] == doc_pieces[0]["doc_id"]
                for p in doc_pieces
            )
            and all(
                p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]])
                for p in doc_pieces
            )
            for ids in candidates
        ]
        del candidates[matches.index(True)]
    assert not any(expected.values())


def shingles(text: str | None, n: int = 5) -> frozenset[str]:
    words = split_words(text, lower=True)
    return frozenset(
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def links(
    texts: Mapping[int, str | None], n: int = 5, percent: int = 75
) -> list[tuple[int, int, int, int]]:
    """Return (smaller id, larger id, intersection size, union size) for each pair meeting the Jaccard threshold."""
    sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, n))
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]


def components(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_signals(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            i + j
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for j in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def terms(text: str | None) -> list[str]:
    """Tokenize text the same way as the positional index."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_minimal_match_spans(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    """Return the minimal spans that contain the phrase in order, with at most ``slop`` extra words."""

    def has_match(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(term in remaining for term in phrase)

    starts = [start for start, word in enumerate(words) if word in phrase[:1]]
    spans = [
        (start, start + len(phrase) + extra)
        for start in starts
        for extra in range(slop + 1)
    ]
    return [
        (i, j)
        for i, j in spans
        if has_match(i, j) and not has_match(i + 1, j) and not has_match(i, j - 1)
    ]


def runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by checking every period at every position."""
    periods = {}
    symbols = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[:-period] == symbols[period:], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for span in np.column_stack([starts, lengths])[
            lengths >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault(tuple(span), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(
    words: list[str], repeat_runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    """Remove the words that follow the first period of each run."""
    dropped = {
        position
        for start, length, period in repeat_runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]


def phrase_counts(docs: Iterable[tuple[str | None, str | None]], order: int) -> Counter:
    """Count n-grams in (lang, text) rows, keyed by (lang, words). The empty phrase holds the total word count."""
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = tuple(split_words(segment, lower=True))
            spans = (
                (i, n)
                for i in range(len(words))
                for n in range(order + 1)
                if i + n <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, words[i : i + n]) for i, n in spans
            )
    return counts


def hash_integers(first: int, *rest: int) -> int:
    """Hash one or more integers with ``splitmix_hash``."""
    return int(splitmix_hash(np.array([first], np.uint64), *rest)[0])


def span_hash(text: str) -> int:
    """Hash a short text span using a polynomial hash of its characters."""
    return hash_integers(
        sum(
            (ord(char) + 1) * 0x9E3779B97F4A7C15 ** (2 + n)
            for n, char in enumerate(text)
        )
        % 2**64
    )


def slot(hash_value: int, n_slots: int) -> int:
    """Map a hash to an index in a weight table."""
    return (hash_value >> 32) * n_slots >> 32
