"""Personal data against the patterns applied by hand; all addresses and numbers are made up for the test."""

import random
import re
import time

from flightcast.llm.personal_data import with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": all(int(p) <= 255 for p in hit.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def by_hand(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "")
            if valid(kind, m[0])]


def spans(spark, texts):
    rows = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "text").orderBy("n")
    return [[tuple(s)[:3] for s in r["personal_data"] if s["kind"] in PATTERNS] for r in rows.collect()]


def test_spans_match_the_patterns(spark):
    rng = random.Random(8)
    parts = ["ann@example.org", "a@b", "é@x.y", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111111111111112",
             "+1 (555) 010-9999", "+12", "7", ".", "-", " ", "é", "😀", "@", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)] + [None, ""]
    assert spans(spark, texts) == [by_hand(t) for t in texts]


def test_many_matches_in_one_text(spark):
    text = "ann@example.org 10.0.0.1 " * 50_000
    start = time.time()
    assert spans(spark, [text]) == [by_hand(text)]
    assert time.time() - start < 60


def test_empty_table(spark):
    assert with_personal_data(spark.createDataFrame([], "text string")).count() == 0
