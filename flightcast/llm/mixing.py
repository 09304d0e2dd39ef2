"""Mixing overlapping sources to target sizes with as little repetition as possible.

Documents with the same set of sources form a *pattern*.  A min-cost flow routes the words of the patterns to the
sources' targets, each further copy of a pattern costing more than the one before; only the patterns' sums reach the
driver.  Within a pattern, documents are taken in a seeded order until the routed words are used up: whole buckets
of that order first, then every later document that still fits.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping
from itertools import chain, count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flightcast.llm.storage import from_row, stored, with_row

# Documents in a bucket of a pattern's seeded order, on average.
BUCKET_DOCS = 2000
# What n buckets leave over is offered to the next n * WIDER ones: few of their documents are small enough to fit.
WIDER = 1000
# Plans of up to this many patterns are broadcast.
BROADCAST_PATTERNS = 500


class FlowNetwork:
    """Min-cost flow with integer capacities by successive cheapest paths."""

    def __init__(self) -> None:
        self.arcs: list[list] = []  # [to, free capacity, cost]; arc i ^ 1 is the reverse of arc i
        self.out: dict = {}

    def arc(self, start, end, capacity: int, cost: int = 0) -> int:
        for a, b, free, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.out.setdefault(a, []).append(len(self.arcs))
            self.out.setdefault(b, [])
            self.arcs.append([b, free, price])
        return len(self.arcs) - 2

    def _cheapest_path(self, start, end) -> list[int]:
        cost, via, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for i in self.out.get(node, ()):
                to, free, price = self.arcs[i]
                if free > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    if to not in waiting:
                        waiting.add(to)
                        queue.append(to)
        path, node = [], end
        while node != start and node in via:
            path.append(via[node])
            node = self.arcs[via[node] ^ 1][0]
        return path

    def send(self, start, end) -> None:
        """Send as much as possible from ``start`` to ``end`` at the least cost."""
        while path := self._cheapest_path(start, end):
            amount = min(self.arcs[i][1] for i in path)
            for i in path:
                self.arcs[i][1] -= amount
                self.arcs[i ^ 1][1] += amount


def route(patterns: Mapping[tuple, int], targets: Mapping[str | None, float], max_copies: int) -> dict[tuple, int]:
    """Words to take from each pattern (a tuple of sources, with its size) so that the sources meet their targets."""
    network = FlowNetwork()
    copies = {}
    for pattern, size in patterns.items():
        copies[pattern] = [network.arc("start", ("pattern", pattern), size, cost) for cost in range(max_copies)]
        for source in pattern:
            if source in targets:
                network.arc(("pattern", pattern), ("source", source), max_copies * size)
    for source, target in targets.items():
        network.arc(("source", source), "end", round(target))
    network.send("start", "end")
    return {pattern: sum(network.arcs[i ^ 1][1] for i in arcs) for pattern, arcs in copies.items()}


def capped_shares(sizes: Mapping, weights: Mapping, total: float, max_copies: float) -> dict:
    """``total`` shared by weight, no share above ``max_copies`` times its size; the excess is shared again."""
    shares, rest = {}, dict(weights)
    while rest:
        unit = max(0.0, total - sum(shares.values())) / sum(rest.values())
        full = [k for k, weight in rest.items() if unit * weight >= max_copies * sizes[k]]
        if not full:
            return shares | {k: unit * weight for k, weight in rest.items()}
        for k in full:
            shares[k] = float(max_copies * sizes[k])
            del rest[k]
    return shares


def _pattern(sources: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Documents of one pattern, in seeded order, that still fit into what is left, and what they leave over."""
    left, taken = int(docs["left"].iloc[0]), []
    for _, place, size in docs.sort_values(["bucket", "place"])[["bucket", "place", "size"]].itertuples(index=False):
        if size <= left:
            taken.append(place)
            left -= size
    return pd.DataFrame({"pattern": [docs["pattern"].iloc[0]], "taken": [taken], "left": [left]})


def _fitting(rows: DataFrame, buckets: Mapping[str, int], last: Mapping[str, tuple[int, int]]) -> DataFrame:
    """(pattern, taken): documents from each pattern's last bucket on that fit into the words left there."""
    spark, kind = rows.sparkSession, "pattern string, taken array<bigint>, left bigint"
    found = spark.createDataFrame([], kind)
    # The quota may end with the last bucket's last document, so one more bucket comes before wider ranges.
    for span in chain([1], (WIDER ** i for i in count())):
        last = {p: (start, left) for p, (start, left) in last.items() if left > 0 and start < buckets[p]}
        if not last:
            break
        ranges = spark.createDataFrame([(p, start, start + span, left) for p, (start, left) in last.items()],
                                       "pattern string, start bigint, end bigint, left bigint")
        offered = rows.join(_sized_broadcast(ranges, len(last)), "pattern").where("start <= bucket and bucket < end")
        offered = offered.groupBy("pattern", "bucket", "place").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        offered = offered.where("0 < size and size <= left")
        taken = stored(offered.groupBy("pattern").applyInPandas(_fill, kind), "mixture-fill")
        over = {r["pattern"]: r["left"] for r in taken.select("pattern", "left").collect()}
        last = {p: (start + span, over.get(p, left)) for p, (start, left) in last.items()}
        found = found.unionByName(taken)
    return found.groupBy("pattern").agg(F.flatten(F.collect_list("taken")).alias("taken"))


def mixture_plan(docs: DataFrame, targets: Mapping[str | None, float], doc_id: str = "doc_id",
                 sources: str = "sources", size: str = "size", max_copies: int = 2, seed: int = 7) -> DataFrame:
    """One row per pattern for ``with_copies``: how often to take its documents, and which of them once more.

    ``docs`` needs an id, an array of sources and a size for each document; it is read several times, so it should
    be a stored table without texts.
    """
    spark = docs.sparkSession
    rows = docs.select(_pattern(F.col(sources)).alias("pattern"), F.xxhash64(F.lit(seed), doc_id).alias("place"),
                       F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"))
    sums = rows.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sums = [(r["pattern"], r["size"], r["n"]) for r in sums if r["pattern"] is not None]
    words = route({tuple(json.loads(p)): n_words for p, n_words, _ in sums}, targets, max_copies)
    buckets = {p: 1 + n // BUCKET_DOCS for p, _, n in sums}
    quotas_of = {p: divmod(words[tuple(json.loads(p))], max(1, n_words)) for p, n_words, _ in sums}
    quotas = spark.createDataFrame([(p, left, buckets[p]) for p, (_, left) in quotas_of.items()],
                                   "pattern string, left bigint, buckets bigint")
    quotas = _sized_broadcast(quotas, len(sums))

    rows = rows.join(quotas.select("pattern", "buckets"), "pattern").withColumn("bucket", F.pmod("place", "buckets"))
    filled = rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("size")).withColumn(
        "before", F.sum("size").over(W.partitionBy("pattern").orderBy("bucket")) - F.col("size"))
    last = filled.join(quotas, "pattern").where("before <= left and left < before + size").select(
        "pattern", "bucket", (F.col("left") - F.col("before")).alias("left"))
    last = {r["pattern"]: (r["bucket"], r["left"]) for r in last.collect()}
    plan = spark.createDataFrame([(p, whole, last.get(p, (None,))[0], buckets[p], seed) for p, (whole, _) in quotas_of.items()],
                                 "pattern string, whole int, bucket bigint, buckets bigint, seed int")
    return _sized_broadcast(plan.join(_fitting(rows, buckets, last), "pattern", "left"), len(sums))


def _sized_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_PATTERNS else df


def with_copies(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", sources: str = "sources",
                into: str = "copies") -> DataFrame:
    """``docs`` with the number of times that the mixture takes each document.

    Rows with equal ids and sources are taken together, and so are rows without an id.  Documents without sources
    are never taken.  A column named ``into`` is replaced; all others and all rows stay.
    """
    rows = with_row(docs, _pattern(F.col(sources)).alias("pattern"), F.col(doc_id).alias("id"))
    place = F.xxhash64("seed", "id")
    once_more = (F.pmod(place, "buckets") < F.col("bucket")) | F.array_contains("taken", place)
    copies = F.coalesce(F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int"), F.lit(0))
    return from_row(rows.join(plan, "pattern", "left"), docs, copies, into)
