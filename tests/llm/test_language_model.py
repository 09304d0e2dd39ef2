"""The language model against a plain recomputation from dictionaries, on texts made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightcast.llm import language_model

WORD = re.compile(r"[^ \t\n\v\f\r]+")


def tokens(text):
    return [*(w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")), None]


def discounts(counts):
    n = Counter(counts)
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
    return [0, *(max(0.0, k - (k + 1) * share * n[k + 1] / n[k]) if n[k] else k for k in (1, 2, 3))]


def by_hand(train, texts):
    pairs = Counter(pair for t in train for pair in zip(["<start>", *tokens(t)], tokens(t)))
    words, before, after = Counter(w for t in train for w in tokens(t)), Counter(b for _, b in pairs), defaultdict(list)
    for (a, _), count in pairs.items():
        after[a].append(count)
    high, low = discounts(pairs.values()), discounts(before.values())
    spare = sum(low[min(c, 3)] for c in before.values()) / len(pairs) if pairs else 1

    def probability(a, b):
        alone = (before[b] - low[min(before[b], 3)]) / max(len(pairs), 1) + spare / (len(words) + 1)
        if a not in after:
            return alone
        count, total = pairs[a, b], sum(after[a])
        return (count - high[min(count, 3)]) / total + sum(high[min(c, 3)] for c in after[a]) / total * alone

    total = sum(words.values())
    vocabulary = [*words, "<unseen>"]
    assert not words or math.isclose(sum(probability(next(iter(after)), b) for b in vocabulary), 1)
    return [(len(tokens(t)), sum(words[w] > 0 for w in tokens(t)),
             sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens(t)),
             sum(math.log10(probability(a, b)) for a, b in zip(["<start>", *tokens(t)], tokens(t)))) for t in texts]


@pytest.mark.parametrize("shard_chars, slice_bytes", [(1 << 25, 1 << 22), (300, 500)])
def test_scores_match_plain_counts(spark, monkeypatch, shard_chars, slice_bytes):
    monkeypatch.setattr(language_model, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    words = ["the"] * 40 + [f"{a}{b}" for a in "abÉß" for b in "xyzt"]
    train = [" ".join(rng.choices(words, k=rng.choice([1, 4, 30]))) for _ in range(200)] + [None, "", " \n", "The  THE\tend"]
    texts = train[::7] + ["the unknown ax", "É the", None, "", "new words only", "  ax"]
    model = language_model.fit(spark.createDataFrame([(t,) for t in train], "words string").repartition(3), "words")
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(2)
    found = rows.select("n", language_model.log_probability(F.col("text"), model).alias("lm")).orderBy("n").collect()
    for row, expected in zip(found, by_hand(train, texts), strict=True):
        assert tuple(row["lm"]) == pytest.approx(expected, rel=1e-9), texts[row["n"]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    model = language_model.fit(none)
    some = spark.createDataFrame([("a b",)], "text string")
    assert tuple(some.select(language_model.log_probability(F.col("text"), model)).first()[0]) == (3, 0, 0, 0)
    assert none.select(language_model.log_probability(F.col("text"), model)).count() == 0
