"""Toxicity of texts by their nearest labelled examples, with the examples as evidence.

Terms are the whole lower-cased words; where a script puts no spaces between words, also all groups of two and three
neighbouring letters.  The labelled examples tell which terms speak for toxicity; how common these are in all documents
gives their TF-IDF weights.  The examples form a small inverted index in blocks: a block's largest weight per term
bounds the cosine of all its examples, and the search stops when no unread block can hold a nearer one, so the
neighbours are exact.  Votes count by cosine and are drawn towards the rate of toxic examples that hold none of the
terms.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.storage import stored, tidied_column

BLOCK_EXAMPLES = 64
# Vowel signs and accents that are characters of their own belong to the word around them.
_WORDS = re.compile("[\\w\u0300-\u036f\u0900-\u0963\u0966-\u0dff\u0e00-\u0eff\u1000-\u109f\u1780-\u17d3]+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17d3\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")


def terms_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    terms = _WORDS.findall(text)
    for run in _UNSPACED.findall(text):
        terms += [run[i:i + n] for n in (2, 3) for i in range(len(run) - n + 1)]
    return terms


@dataclass(frozen=True)
class Example:
    """A labelled text by its counts of informative terms."""

    id: int
    toxic: int
    counts: Mapping[str, int]


class NearestExamples:
    """Exact cosine search over TF-IDF vectors of examples through a block-max inverted index."""

    def __init__(self, examples: Sequence[Example], idf: Mapping[str, float], silent_rate: float, neighbours: int = 15):
        self.idf, self.silent_rate, self.neighbours = idf, silent_rate, neighbours
        vectors = [(self.vector(e.counts), e) for e in examples]
        # Examples with the same heaviest term lie together, which keeps the blocks' bounds tight.
        vectors = sorted(((v, e) for v, e in vectors if v), key=lambda ve: (max(ve[0], key=ve[0].get), ve[1].id))
        self.blocks = []
        for start in range(0, len(vectors), BLOCK_EXAMPLES):
            rows = vectors[start:start + BLOCK_EXAMPLES]
            postings: dict[str, list[tuple[int, float]]] = {}
            for i, (vector, _) in enumerate(rows):
                for term, weight in vector.items():
                    postings.setdefault(term, []).append((i, weight))
            most = {term: max(weight for _, weight in found) for term, found in postings.items()}
            self.blocks.append((most, postings, [(e.id, e.toxic) for _, e in rows]))

    def vector(self, counts: Mapping[str, int]) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()} if length else {}

    def nearest(self, query: Mapping[str, float]) -> list[tuple[float, int, int]]:
        """The (cosine, minus id, label) of the nearest examples that share a term, nearest first."""
        bounds = sorted(((sum(w * most.get(t, 0.0) for t, w in query.items()), i)
                         for i, (most, _, _) in enumerate(self.blocks)), reverse=True)
        best: list[tuple[float, int, int]] = []
        for bound, i in bounds:
            if not bound or len(best) == self.neighbours and bound < best[0][0] - 1e-9:
                break
            _, postings, rows = self.blocks[i]
            cosines: dict[int, float] = {}
            for term, weight in query.items():
                for row, other in postings.get(term, ()):
                    cosines[row] = cosines.get(row, 0.0) + weight * other
            for row, cosine in cosines.items():
                found = (cosine, -rows[row][0], rows[row][1])
                if len(best) < self.neighbours:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return sorted(best, reverse=True)

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Toxicity from 0 to 1, and the ids of the three nearest examples."""
        query = self.vector(Counter(filter(self.idf.__contains__, terms_of(text))))
        near = self.nearest(query) if query else []
        votes = sum(cosine for cosine, _, toxic in near if toxic) + self.silent_rate
        return votes / (sum(cosine for cosine, _, _ in near) + 1), [-i for _, i, _ in near[:3]]


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_examples: int = 12_000, least_rate: float = 0.45) -> NearestExamples:
    """Build the index from at most ``max_examples`` rows of ``labels``, drawn by a hash of their ids.

    A term is informative if the share of toxic ones among the examples that hold it is at least ``least_rate`` at the
    lower end of its 95% confidence interval.  Its document frequency counts all ``docs``.
    Rows without an id or label are left out; with no usable labels every text gets the same low score.
    """
    own = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(doc_id).alias("example")).agg(F.max(label).cast("int").alias("toxic"))
    own = F.broadcast(own.orderBy(F.xxhash64("example"), "example").limit(max_examples))

    @F.arrow_udf("map<string,int>")
    @tidied_column
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([list(Counter(terms_of(t.as_py())).items()) for t in texts], pa.map_(pa.string(), pa.int32()))

    texts = docs.select(F.col(doc_id).alias("example"), F.col(text).alias("text"))
    examples = stored(texts.join(own, "example").select("example", "toxic", counts("text").alias("counts")), "examples")
    entries = examples.select("example", "toxic", F.explode("counts").alias("term", "count"))
    n, toxic = F.count("*"), F.sum("toxic")
    rate = (toxic + 2 - 2 * F.sqrt(toxic * (n - toxic) / n + 1)) / (n + 4)  # Wilson's interval at two deviations
    terms = {row["term"] for row in entries.groupBy("term").agg(rate.alias("rate")).where(F.col("rate") >= least_rate)
             .select("term").collect()}

    @F.arrow_udf("array<string>")
    @tidied_column
    def present(column: pa.Array) -> pa.Array:
        return pa.array([list(terms.intersection(terms_of(t.as_py()))) for t in column], pa.list_(pa.string()))

    found = docs.select(F.explode(present(text)).alias("term")).groupBy("term").count().collect() if terms else []
    total = docs.count() if terms else 0
    idf = {row["term"]: math.log(1 + total / row["count"]) for row in found}
    known = examples.select("example", "toxic", F.map_filter("counts", lambda term, _: term.isin(*terms)).alias("counts"))
    rows = [Example(*row) for row in known.collect()] if terms else []
    silent = [e.toxic for e in rows if not e.counts] or [0]
    return NearestExamples(rows, idf, (sum(silent) + 0.1) / (len(silent) + 1))


def with_toxicity(docs: DataFrame, model: NearestExamples, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct of the toxicity ``score`` (0 to 1) of each whole text and its ``evidence``.

    The evidence is the ids of the nearest labelled examples.  A null or empty text scores as one without any
    informative term.  A column named ``into`` is replaced; all others and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of examples

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    @tidied_column
    def score(texts: pa.Array) -> pa.Array:
        rows = [shared.value.score(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()),
                                           pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["score", "evidence"])

    return docs.withColumn(into, score(F.col(text)))
