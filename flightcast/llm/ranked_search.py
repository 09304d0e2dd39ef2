"""Exact ranked word search with the Best Position Algorithm over lists in order of impact.

A document's score is the sum of integer impacts of the query's terms.  Documents are indexed in parts, each with one
list of postings for every query term, highest impact first.  For each query the lists of a part are read in parallel,
and every document met is looked up in all lists at once.  Those look-ups mark positions that have been seen; behind the
unbroken run of seen positions at the head of a list, no document can have a higher impact than the first unseen one.
The sum of these impacts bounds all documents not met yet, and reading stops once it is below the k-th best score.  The
best of each part are merged by Spark.  Parts keep only the terms of the queries, which are searched in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightcast.llm.storage import stored
from flightcast.llm.words import batch_slices, text_bytes, word_hashes

# Text in one part of the index, and of the queries searched at a time, in bytes.
PART_BYTES = 1 << 24
QUERY_BYTES = 1 << 25
# Positions read from every list before the first check whether to stop; each later step doubles them.
FIRST_STEP = 32

# Terms are runs of ASCII letters and digits and of all other characters, A-Z lower-cased; the rest separates them.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32
_TERM_BYTES[65:91] += 32
_PARTS = ("documents bigint, terms bigint, ids binary, lengths binary, doc_counts binary, "
          "posting_terms binary, posting_docs binary, frequencies binary")


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts in order, and each text's offsets into them; null has none."""
    data, offsets = text_bytes(texts)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[data])]
    return word_hashes(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def _part(ids: np.ndarray, texts: pa.Array, wanted: np.ndarray) -> tuple:
    """One row of the index: the documents that hold any of the ``wanted`` terms, with their postings by term."""
    hashes, offsets = term_hashes(texts)
    lengths = np.diff(offsets)
    at = np.searchsorted(wanted, hashes)
    found = np.flatnonzero(wanted[np.minimum(at, len(wanted) - 1)] == hashes) if len(wanted) else np.zeros(0, int)
    docs = np.searchsorted(offsets, found, "right") - 1
    pairs, frequencies = np.unique(at[found].astype(np.int64) * len(ids) + docs, return_counts=True)
    terms, docs = pairs // max(len(ids), 1), pairs % max(len(ids), 1)
    held, docs = np.unique(docs, return_inverse=True)
    held_terms, doc_counts = np.unique(terms, return_counts=True)
    return ((lengths > 0).sum(), lengths.sum(), ids[held].tobytes(), lengths[held].astype(np.int64).tobytes(),
            np.stack([held_terms, doc_counts]).astype(np.int64).tobytes(), terms.astype(np.int32).tobytes(),
            docs.astype(np.int32).tobytes(), frequencies.astype(np.int32).tobytes())


class _Lists:
    """The postings of one part by term, with direct access by document and sorted access by impact."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        terms, self.docs, tf = (np.frombuffer(row[c], np.int32) for c in ("posting_terms", "posting_docs", "frequencies"))
        length_norm = 10 + 90 * lengths * documents // max(all_terms, 1)
        tf = tf.astype(np.int64)
        self.impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length_norm[self.docs]))
        self.borders = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.order = np.lexsort((-self.impacts, terms))  # positions by falling impact within each term
        self.ranks = np.empty(len(terms), np.int64)
        self.ranks[self.order] = np.arange(len(terms))

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(document ids, scores) of the ``k`` best documents with a positive score, ties to smaller ids."""
        lists = [(a, b) for a, b in zip(self.borders[terms], self.borders[terms + 1]) if a < b]
        heads = [a for a, _ in lists]  # first position of each list that has not been seen
        seen = [np.zeros(b - a + 1, bool) for a, b in lists]
        met = np.zeros(len(self.ids), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, FIRST_STEP
        while True:
            bound = sum(int(self.impacts[self.order[head]]) for head, (_, end) in zip(heads, lists) if head < end)
            if bound == 0 or len(scores) >= k and np.partition(scores, -k)[-k] > bound:
                break
            new = [self.docs[self.order[a + read:min(a + read + step, b)]] for a, b in lists]
            new = np.unique(np.concatenate(new))
            new = new[~met[new]]
            met[new] = True
            totals = np.zeros(len(new), np.int64)
            for i, (a, b) in enumerate(lists):
                own = self.docs[a:b]
                at = np.minimum(np.searchsorted(own, new), b - a - 1)
                hits = own[at] == new
                totals[hits] += self.impacts[a + at[hits]]
                seen[i][self.ranks[a + at[hits]] - a] = True
                heads[i] += int(np.argmin(seen[i][heads[i] - a:]))
            docs, scores = np.r_[docs, new], np.r_[scores, totals]
            read, step = read + step, 2 * step
        ids = self.ids[docs]
        top = np.lexsort((ids, -scores))[:k]
        top = top[scores[top] > 0]
        return ids[top], scores[top]


def _search_block(docs: DataFrame, queries: list[np.ndarray], k: int) -> DataFrame:
    """(query, doc, score) of the best documents of every part for each query, given as its terms' hashes."""
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries]))
    queries = [np.searchsorted(wanted, terms) for terms in queries]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text", PART_BYTES):
                row = _part(part.column("id").to_numpy(), part.column("text"), wanted)
                yield pa.RecordBatch.from_arrays([pa.array([v.item() if isinstance(v, np.generic) else v]) for v in row],
                                                 [c.split()[0] for c in _PARTS.split(", ")])

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in batch.column("doc_counts").to_pylist():
                terms, documents = np.frombuffer(part, np.int64).reshape(2, -1)
                counts[terms] += documents
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "documents"])

    parts = stored(docs.mapInArrow(index, _PARTS), "search-index")
    documents, terms = parts.agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = documents or 0, terms or 0
    counts = parts.select("doc_counts").mapInArrow(document_counts, "term bigint, documents bigint")
    weights = np.zeros(len(wanted), np.int64)
    for term, held in counts.groupBy("term").agg(F.sum("documents")).collect():  # one row for each term of the block
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lists = _Lists(row, weights, documents, terms)
                found = [lists.best(query, k) for query in queries]
                rows = [(i, *pair) for i, best in enumerate(found) for pair in zip(*best)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["query", "doc", "score"])

    return parts.mapInArrow(search, "query bigint, doc bigint, score bigint")


def ranked_documents(docs: DataFrame, queries: DataFrame, doc_id: str, text: str, query_id: str, query_text: str,
                     k: int = 10) -> DataFrame:
    """The ``k`` best documents (query, rank, doc, score) for every row of ``queries``.

    Only scores above 0 count; equal ones rank by smaller ``doc_id``, an integer.  Rows without an id are left out, null
    and empty texts match nothing, and equal queries each get their own result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES) or 1
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))), "search-queries")
    found = []
    for block in range(blocks):
        rows = queries.where(F.col("block") == block).select("id", "text").collect()
        hashes, offsets = term_hashes(pa.array([row["text"] for row in rows], pa.string()))
        terms = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        best = _search_block(docs, terms, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(rows)],
                                      f"query bigint, id {queries.schema['id'].dataType.simpleString()}")
        found.append(best.join(names, "query").select(F.col("id").alias("query"), "rank", "doc", "score"))
    return reduce(DataFrame.unionByName, found)
