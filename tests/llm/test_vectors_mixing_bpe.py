"""Vector search and grouping, source mixing and token encoding against direct computations."""

import gc
import os
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightcast.llm import bpe, components, mixing, topk_search, vector_dedup
from flightcast.llm.jobs import tokenizer_definition


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(6)
    centres = random.standard_normal((60, 16))
    rows = [(i, [float(x) for x in centres[i % 60] + random.standard_normal(16) * 0.12], i % 3) for i in range(600)]
    rows += [(700, rows[5][1], rows[5][2]), (701, None, 1), (702, [0.0] * 16, 1), (703, [float("nan")] * 16, 1),
             (704, [1.0, None] * 8, 1), (705, [1.0] * 3, 1), (706, rows[5][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")


def test_vector_links(vectors):
    rows, df = vectors
    good = [r for r in rows if r[0] <= 700]
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    got = {r.id: r for r in vector_dedup.linked_vectors(df).collect()}
    assert len(got) == len(rows)
    found = sum(got[r[0]].links for r in good)
    assert 0.98 * linked.sum() <= found <= linked.sum()
    assert all(got[i].links == 0 and got[i].component == i for i in range(701, 707))
    assert got[700].component == got[5].component


def test_top_matches(spark):
    random = np.random.default_rng(8)
    values = random.integers(-50, 50, (400, 6))
    values[100:140] = values[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(900, None)],
                               "vec_id bigint, embedding array<bigint>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.best_matches(df, df.where("vec_id % 50 = 0"), 7).collect()}
    for q in range(0, 400, 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in best]
    assert len(got) == 8 * 7


def test_vectors_of_every_length_are_compared(spark):
    random = np.random.default_rng(9)
    pairs = {length: random.standard_normal(length).tolist() for length in (1, 2, 3, 40)}
    rows = [(10 * n + copy, [x * (1 + copy) for x in v], 1) for n, v in pairs.items() for copy in (0, 1)]
    rows += [(1000 + i, random.standard_normal(8).tolist(), 1) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.id: (r.links, r.component) for r in vector_dedup.linked_vectors(df).collect()}
    assert all(got[10 * n + copy] == (1, 10 * n) for n in pairs for copy in (0, 1))

    whole = df.selectExpr("vec_id", "transform(embedding, x -> floor(x * 1000)) as embedding")
    best = topk_search.best_matches(whole, whole.where("vec_id in (20, 1000)"), 5).collect()
    assert [r.vec_id for r in best if r.query_id == 20] == [21]
    assert len([r for r in best if r.query_id == 1000 and r.vec_id > 1000]) == 5


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = components.connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_flow_repeats_as_little_as_possible():
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60}, 2)
    assert sum(taken.values()) == 210 and taken[("a",)] == 100 and taken[("a", "b")] == 100
    assert mixing.route({("a",): 10}, {"a": 50}, 2) == {("a",): 20}
    assert mixing.capped_shares({"a": 10, "b": 100}, {"a": 3, "b": 1}, 90, 2) == {"a": 20.0, "b": 70.0}


def test_mixture_meets_targets(spark):
    rows = [(i, ["a"] if i % 3 else ["a", "b"], 1 + i % 37) for i in range(3000)] + [(None, None, 5), (9000, [], 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, sources array<string>, size bigint")
    total = sum(r[2] for r in rows[:3000])
    plan = mixing.mixture_plan(docs, {"a": 0.7 * total, "b": 0.2 * total})
    got = mixing.with_copies(docs, plan)
    assert abs(got.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] - 0.9 * total) < 40
    assert got.agg(F.max("copies")).first()[0] <= 2
    again = mixing.with_copies(docs.repartition(5), mixing.mixture_plan(docs.repartition(5), {"a": 0.7 * total, "b": 0.2 * total}))
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))


def test_small_source_beside_a_large_one_is_filled(spark):
    small = F.col("id") < 40
    docs = spark.range(100_040).select(F.col("id").alias("doc_id"), F.array(F.when(small, "small").otherwise("large")).alias("sources"),
                                       F.when(small, 20 + F.col("id") * 7 % 31).otherwise(3 + F.col("id") % 400).alias("size"))
    targets = {"small": 700, "large": 9_999_991}
    got = mixing.with_copies(docs, mixing.mixture_plan(docs, targets))
    sums = got.groupBy(F.col("sources")[0].alias("source")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.min(F.when(F.col("copies") == 0, F.col("size"))).alias("least"))
    for row in sums.collect():
        assert 0 <= targets[row.source] - row.taken < row.least


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_encoding_round_trip(spark):
    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    texts = ["", None, "Don't  STOP\n2024!", "ΟΔΟΣ É é ŉ İi ß 日本語 😀👍🏽", "a<|endoftext|>b <|startoftext|>", "\x00\x1cx\x85y",
             "zq" * 5000, "l'été d'ÉLAN’s 50€ Straße ¡no! Привет",
             " ".join(f"a{c}1{c}B" for c in map(chr, range(0xa1, 0x10000)) if bpe.SETTLED.fullmatch(c)), "ﬁ K Å q̣̇"]
    got = bpe.with_tokens(spark.createDataFrame(enumerate(texts), "i int, text string"), definition).collect()
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens.ids, "<u4").tolist() == ids
        assert row.tokens.decoded == library.decode(ids, skip_special_tokens=False)
    encoder = bpe.BoundaryEncoder(definition)
    assert all("".join(encoder.fragments(w)) == w for w in ("qzxj", "the", "ĠÃ©q"))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_an_encoder_gives_its_memory_back_at_once():
    encoder = bpe.BoundaryEncoder(tokenizer_definition())
    encoder.encode("some words, kept by the encoder")
    gone = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()


def test_mixing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, sources array<string>, size bigint")
    assert mixing.with_copies(docs, mixing.mixture_plan(docs, {})).count() == 0
