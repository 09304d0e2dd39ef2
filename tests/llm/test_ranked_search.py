"""Ranked word search against a plain recomputation of all scores, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from flightcast.llm import ranked_search
from flightcast.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def by_hand(docs, queries, k):
    counts = [(d, Counter(terms(t))) for d, t in docs if d is not None]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_ranking_matches_all_scores(spark, monkeypatch, small_parts):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "ABCDéß" for b in "xyz9"] + ["the"] * 12
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(700 + i, docs[3][1]) for i in range(30)] + [(800, None), (801, ""), (802, "..."), (None, "Ax By"), (3, docs[3][1])]
    queries = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 3, 9])))) for i in range(25)]
    queries += [(100, None), (101, "unseen"), (102, docs[3][1]), (102, docs[3][1])]
    if small_parts:
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)
    found = ranked_documents(spark.createDataFrame(docs, "doc int, text string").repartition(7 if small_parts else 1),
                             spark.createDataFrame(queries, "doc int, text string"), "doc", "text", "doc", "text", 10)
    assert found.columns == ["query", "rank", "doc", "score"]
    rows = [tuple(r) for r in found.collect()]
    expected = by_hand(docs, queries, 10)
    assert set(rows) == expected and len(rows) == len(expected) + 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "a int, b string")
    some = spark.createDataFrame([(1, "x")], "a int, b string")
    assert ranked_documents(none, some, "a", "b", "a", "b").count() == 0
    assert ranked_documents(some, none, "a", "b", "a", "b").count() == 0
