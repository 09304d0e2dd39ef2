"""Text operators against plain Python on small made-up rows, odd ones included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightcast.llm import line_dedup, minhash_dedup, passage_dedup, personal_data, secrets, toxicity, words

SCHEMA = "doc_id bigint, text string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    random = np.random.default_rng(3)
    def prose(n, vocabulary=400):
        return " ".join(f"w{i}" for i in random.integers(0, vocabulary, n))
    passage, long = prose(70), prose(3000)
    near = prose(200).split(" ")
    texts = [None, "", "  \t\n", passage, f"{prose(30)} {passage}\n{prose(20)}", f"é {passage} {passage}", prose(49), long,
             long, long + " end", "one two", "ONE two", "a shared line\n\nA SHARED LINE \nnew", "x\na shared line", "\n"]
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1:]) for i in range(5, 200, 20)]
    return [(i, text, "clash") for i, text in enumerate(texts)] + [(None, passage, "clash"), (3, passage, "clash")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_match_the_pattern():
    import pyarrow as pa
    texts = ["", None, " a b  c\x0b", "é è\n", "x" * 3_000_000 + " y", "\x1c a"]
    column = pa.array(["skipped", *texts]).slice(1)
    assert words.word_counts(column).tolist() == [len(WORDS.findall(t or "")) for t in texts]
    hashes, offsets = words.word_hashes(pa.array(["The cat", "the CAT", "cat the"]), lower=True)
    assert offsets.tolist() == [0, 2, 4, 6] and hashes[0] == hashes[2] == hashes[5] != hashes[1] == hashes[3]
    again = words.rolling_hashes(np.tile(hashes[:2], 3), 2)
    assert again[0] == again[2] == again[4] != again[1] == again[3]


def test_passages(docs, rows):
    got = passage_dedup.without_repeated_passages(docs, width=50).collect()
    split = [(i, WORDS.findall(t or "")) for i, t, _ in rows]
    first = {}
    for i, own in split:
        for k in range(len(own) - 49):
            if i is not None:
                window = tuple(own[k:k + 50])
                first[window] = min(i, first.get(window, i))
    expected = []
    for i, own in split:
        gone = set()
        for k in range(len(own) - 49):
            if i is not None and first[tuple(own[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        expected.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, *r.passages) for r in got), key=key) == sorted(expected, key=key)
    assert {r.row for r in got} == {"clash"}


def test_windows_around_a_common_short_passage_spread(spark, docs, monkeypatch):
    expected = sorted(map(str, passage_dedup.without_repeated_passages(docs).collect()))
    monkeypatch.setattr(passage_dedup, "COMMON_WINDOWS", 20)
    assert sorted(map(str, passage_dedup.without_repeated_passages(docs).collect())) == expected
    shared = " ".join(f"s{i}" for i in range(25))
    texts = [(i, i, " ".join(f"a{i}x{k}" for k in range(60)) + f" {shared} " + " ".join(f"b{i}x{k}" for k in range(60)))
             for i in range(50)]
    rows = spark.createDataFrame(texts, "doc bigint, content bigint, text string")
    runs = passage_dedup._batch_runs(rows.toArrow().combine_chunks().to_batches()[0], 50, passage_dedup._common_anchors(rows, 50))
    windows = {}
    for anchor, hashes in zip(runs["anchor"].to_pylist(), runs["windows"].to_pylist()):
        windows[anchor] = windows.get(anchor, 0) + len(hashes) // 8
    assert max(windows.values()) <= 50


@pytest.mark.parametrize("batches", [1, 5])
def test_lines(docs, rows, batches):
    got = line_dedup.without_repeated_lines(docs, batches=batches).collect()
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    first = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                first[key(line)] = min(i, first.get(key(line), i))
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or first[key(x)] >= i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, *r.lines) for r in got), key=order) == sorted(expected, key=order)


def test_near_duplicates(docs, rows):
    def shingles(text):
        own = WORDS.findall((text or "").lower())
        return {tuple(own[k:k + 5]) for k in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}
    sets = [(i, shingles(t)) for i, t, _ in rows if i is not None]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = minhash_dedup.near_duplicates(docs).collect()
    assert {r.doc: r.component for r in got} == component and len(got) == len(component)
    assert {r.doc: r["size"] for r in got} == {i: len(s) for i, s in sets}


def test_blocks_of_a_large_bucket_meet_in_one_cell_each(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 20)
    placed = spark.range(300).selectExpr("id doc", "if(id < 100, 0, id) component", "0 number", "5L band")
    cells = {}
    for row in minhash_dedup._cells(placed).collect():
        cells.setdefault(row.cell, []).append(row)
    assert max(map(len, cells.values())) <= 80
    met = [(a.doc, b.doc) for rows in cells.values() for a in rows for b in rows
           if a.doc < b.doc and not (a.main and b.main) and (a.own or a.block != b.block)]
    assert len(met) == len(set(met)) == 300 * 299 // 2 - 100 * 99 // 2


def test_near_duplicates_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 4)
    shared = " ".join(f"s{i}" for i in range(200))
    docs = [(i, shared + "".join(f" d{i % 30}x{k}" for k in range(100)) + f" e{i}") for i in range(90)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc: r.component for r in got} == {i: i % 30 for i in range(90)}


def test_sketches_estimate_similarity():
    random = np.random.default_rng(1)
    pool = random.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    a, b = minhash_dedup.sketches([np.unique(pool[:2000]), np.unique(pool[500:2500])])
    assert abs(minhash_dedup.estimate(a, b) - 0.6) < 0.2


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = ("ü mail a.b+c@mail.example.com.x_y@example.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 not "
            "4111 1111 1111 1112, +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; "
            "phone 555-010-1234; order 555-010-1234-9")
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7" * 50_000 + "a" * 50_000)], "id int, text string")
    found = {r.id: [(s.kind, (r.text or "")[s.start:s.end]) for s in r.personal_data]
             for r in personal_data.with_personal_data(df).collect()}
    assert found == {1: [("email", "a.b+c@mail.example.com.x"), ("email", "_y@example.org"), ("ip", "10.0.0.255"),
                         ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                         ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_phone", "555-010-1234")],
                     2: [], 3: [], 4: []}


def test_secrets(spark):
    # Made-up credentials.
    text = 'é key = "q7Zr!x92LmPv"\ndb_password = key\npath = "q7Zr!x92LmPw"\nAPI_KEY: abc123 token=abc <pwd>Tr0ub4dor&3x</pwd>'
    df = spark.createDataFrame([(1, text), (2, None)], "id int, text string")
    found = {r.id: [(s.kind, (r.text or "")[s.start:s.end]) for s in r.secrets] for r in secrets.with_secrets(df).collect()}
    assert found == {1: [("literal", "q7Zr!x92LmPv"), ("assign", "API_KEY: abc123"), ("literal", "Tr0ub4dor&3x")], 2: []}


def test_long_secret_with_a_uniform_beginning():
    # A made-up credential.
    literal = "z" * 256 + "q7Zr!x92LmPvT4#kWd8&" * 40
    found = secrets.find_secrets(f'signing = "{literal}"', 0.6)
    assert [(s["kind"], s["end"] - s["start"]) for s in found] == [("literal", len(literal))]


def test_toxicity_finds_exact_neighbours(spark):
    random = np.random.default_rng(2)
    idf = {f"t{i}": 1.0 + i / 10 for i in range(12)}
    examples = [toxicity.Example(i, int(random.random() < 0.5), {f"t{t}": int(n) for t, n in zip(
        random.integers(0, 12, 4), random.integers(1, 5, 4))}) for i in range(500)]
    index = toxicity.NearestExamples(examples, idf, 0.1)
    for example in examples[:40]:
        query = index.vector(example.counts)
        cosines = sorted((sum(w * index.vector(e.counts).get(t, 0) for t, w in query.items()) for e in examples), reverse=True)
        assert np.allclose([c for c, _, _ in index.nearest(query)], cosines[:15])


def test_toxicity_learns_made_up_insults(spark):
    random = np.random.default_rng(4)
    texts = [(i, " ".join(f"word{n}" for n in random.integers(0, 50, 20)) + (" blorg zanky" if i % 4 == 0 else ""), i % 4 == 0)
             for i in range(200)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in texts if i < 150], "doc_id bigint, toxic int")
    got = {r.doc_id: r.toxicity.score >= 0.3
           for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert got == {i: bad for i, _, bad in texts} | {900: False}
    silent = toxicity.with_toxicity(docs, toxicity.fit(docs, labels.limit(0))).select(F.max("toxicity.score")).first()[0]
    assert silent < 0.3


@pytest.mark.parametrize("bad, clean", [("blorgach", "blorgine"), ("日本語文字悪口", "日本語文字花見")])
def test_toxicity_tells_words_of_one_beginning_apart(spark, bad, clean):
    # Made-up insults.
    texts = [(i, f"word{i % 7} {clean if i % 4 else bad} word{i % 5}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert {r.doc_id for r in scored if r.toxicity.score >= 0.3} == set(range(0, 200, 4))


def test_toxicity_finds_words_inside_unspaced_text():
    assert {"悪口", "口だ"} <= set(toxicity.terms_of("これはとても長い文で悪口だ"))


def test_empty_table(spark, docs):
    empty = docs.limit(0)
    assert passage_dedup.without_repeated_passages(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_secrets_behind_type_annotations():
    # Credentials made up for the test.
    for text in ('db_password: str = "Xk29fLq0Zt"', 'const password: string = "Xk29fLq0Zt";', 'api_token: Optional[str]="Xk29fLq0Zt"'):
        found = [text[s["start"]:s["end"]] for s in secrets.find_secrets(text, 0.6) if s["kind"] == "literal"]
        assert found == ["Xk29fLq0Zt"], text
