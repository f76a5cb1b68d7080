"""Secret scanning tests. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import pytest
from ratinglab.llm.trigram_index import build_index, find_candidates, trigram_query
from tests.llm.brute_force import find_baseline_secrets
from tests.llm.support import documents
from tests.support import rows

FORMATS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 20,
    "google_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXXXX.eyJXXXXXXXXXX.XXXXXXXXXX",
    "bearer_token": "Authorization: Bearer " + "X" * 20,
    "url_password": "https://user:madeup@example.com",
}
FRAGMENTS = [
    *"token PassWD api_key APIKEY secret AKIA = : ' \" é 😀 ſecret abc".split(),
    " ",
    "0a" * 6,
    "Z9" * 4,
]


def trigrams(text: str) -> frozenset[int]:
    data = text.encode().lower()
    return frozenset(
        int.from_bytes(data[start : start + 3]) for start in range(len(data) - 2)
    )


def spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["secrets"]]


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng, n_checked = random.Random(0), 0
    atoms = (
        "a b ab Ba abb é [ab] [^a] . (ab|ba) (a|) (?:aab) (?i:AB) (?:(?!b)a)".split()
    )
    texts = ["".join(rng.choices("aaabbbBé", k=12)) for _ in range(200)]
    for _ in range(600):
        quantifiers = rng.choices(
            ["", "", "", "", "?", "*", "+", "{2}", "{1,2}", "{4}"], k=4
        )
        pattern = "".join(rng.choice(atoms) + quantifier for quantifier in quantifiers)
        if query := trigram_query(pattern):
            matching_texts = [
                text for text in texts if re.search(pattern, text, re.ASCII)
            ]
            assert all(
                any(required <= trigrams(text) for required in query)
                for text in matching_texts
            ), pattern
            n_checked += bool(matching_texts)
    assert n_checked > 150


def test_builds_and_intersects_posting_lists(spark):
    texts = ["a Token", "tok ken", "to", "ken oke", None, "é!", "akia token"]
    index_df = build_index(documents(spark, texts).coalesce(1))
    postings = sorted(
        (trigram, doc_id)
        for doc_id, text in enumerate(texts)
        for trigram in trigrams(text or "")
    )
    assert rows(index_df.selectExpr("trigram", "explode(doc_ids)")) == postings
    candidates_df = find_candidates(
        index_df, {word: trigram_query(word) for word in ("token", "akia")}
    )
    assert rows(candidates_df.selectExpr("doc_id", "sort_array(queries)")) == [
        (0, ["token"]),
        (6, ["akia", "token"]),
    ]
