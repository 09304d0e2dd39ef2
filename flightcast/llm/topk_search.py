"""Exact top-k search by inner product over an impact-ordered index of integer vectors.

Candidates lie in blocks.  In a block, each dimension's components are quantised to levels, and the rows of one
dimension and level form a posting segment.  A segment's impact is the most that its level adds to the inner product with a query.
Segments are read by descending impact, which narrows the bounds of all scores; reading stops only when the bounds
prove that few rows can still be among the best, and those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.storage import stored
from flightcast.llm.vectors import matrix, usable_vectors

LEVELS = 16
WAVES = 4
# Reading stops once at most this share of a block's rows can still be among the best of any query.
RESCORED = 0.05
BLOCK_VECTORS = 5000
BLOCK_QUERIES = 500


class ImpactIndex:
    """Posting segments of one block of integer vectors: one for each dimension and level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        step = (high - low) // LEVELS + 1
        level = (vectors - low) // step
        self.postings = [np.split(np.argsort(column, kind="stable"), np.searchsorted(np.sort(column), range(1, LEVELS)))
                         for column in level.T]
        self.least = low[:, None] + step[:, None] * np.arange(LEVELS)
        self.most = self.least + step[:, None] - 1

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best rows for each query, but its own id; ties go to the smaller id.

        The queries read the segments together, ordered by the most that a segment adds to any of them.
        """
        weights = queries.T[:, None, :]
        impact = np.maximum(weights * self.least[..., None], weights * self.most[..., None]).astype(float)
        order = np.argsort(-impact.max(axis=2), axis=None, kind="stable")
        rows, dims = self.vectors.shape
        total, unread = np.zeros((rows, len(queries))), np.ones((rows, dims))
        own = self.ids[:, None] == query_ids
        for wave in np.array_split(order, WAVES):
            for dim, level in zip(*np.divmod(wave, LEVELS)):
                found = self.postings[dim][level]
                total[found] += impact[dim, level]
                unread[found, dim] = 0
                impact[dim, level] = -np.inf
            # The most that each dimension can still add to a row that it was not read for.
            rest = impact.max(axis=1)
            highest = np.where(own, -np.inf, total + unread @ np.where(np.isfinite(rest), rest, 0))
            leaders = np.argpartition(-highest, min(k, rows) - 1, axis=0)[:k]
            proven = np.einsum("kqd,qd->kq", self.vectors[leaders], queries).min(axis=0)
            possible = (highest >= proven) & ~own
            if possible.sum(axis=0).max() <= rows * RESCORED:
                break
        best = []
        for query, members in zip(queries, possible.T):
            members = np.flatnonzero(members)
            scores = self.vectors[members] @ query
            first = np.lexsort((self.ids[members], -scores))[:k]
            best.append((self.ids[members][first], scores[first]))
        return best


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product with each query.

    Both tables hold integer vectors.  A query never finds rows with its own id, and equal scores go to the smaller
    id.  Vectors that are null or have null components take no part, and a query meets the vectors of its own length.
    Blocks of queries meet blocks of vectors, so no task holds more than one block of each.
    """
    rows = stored(usable_vectors(vectors, vec_id, vector).select("id", F.col("vector").cast("array<bigint>").alias("vector")),
                  "search-vectors")
    asked = queries.select(F.col(vec_id).cast("bigint").alias("id")).where("id is not null").distinct()
    asked = stored(rows.join(asked, "id", "left_semi").dropDuplicates(["id"]), "search-queries")
    parts, query_parts = 1 + rows.count() // BLOCK_VECTORS, 1 + asked.count() // BLOCK_QUERIES

    def placed(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        return df.select("id", "vector", F.size("vector").alias("length"), place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(found: pa.Table, sought: pa.Table) -> pa.Table:
        result = [(np.zeros(0, np.int64),) * 3]
        if len(found) and len(sought):
            index = ImpactIndex(found["id"].to_numpy(), matrix(found["vector"], np.int64))
            asked_ids = sought["id"].to_numpy()
            found = index.search(asked_ids, matrix(sought["vector"], np.int64), k)
            result += [(np.full(len(ids), query_id), ids, scores) for query_id, (ids, scores) in zip(asked_ids, found)]
        return pa.table([np.concatenate(column) for column in zip(*result)], names=["query_id", "vec_id", "score"])

    cells = ["block", "query_block", "length"]
    best = placed(rows, "block", parts, "query_block", query_parts).groupBy(*cells).cogroup(
        placed(asked, "query_block", query_parts, "block", parts).groupBy(*cells)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    ranked = best.groupBy("query_id").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("best"))
    return ranked.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("place", "match")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "match.vec_id", (-F.col("match.order")).alias("score"))
