"""Removal of lines that an earlier document already holds, batch by batch against an index of seen lines.

The index is a set of levelled, sorted runs of line hashes in the shared folder.  Each batch of documents is joined
with the runs, which tells its known lines from its new ones, and the new ones become a run of their own.  When a
level holds ``FAN_IN`` runs, they are merged into one run of the next level, so a batch meets few runs however many
came before.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from flightcast.llm.storage import from_row, stored, tidied_column, with_row
from flightcast.llm.words import WHITE_SPACE

FAN_IN = 2
KEY = ["high", "low"]


@F.arrow_udf(ArrayType(StructType().add("at", IntegerType()).add("high", LongType()).add("low", LongType())))
@tidied_column
def _line_keys(texts: pa.Array, min_length: pa.Array) -> pa.Array:
    """Position and 128-bit hash of every line whose key is long enough; the key ignores outer space and A-Z case."""
    result = []
    for text, least in zip(texts, min_length.to_pylist()):
        keys = []
        for at, line in enumerate((text.as_py() or "").encode().split(b"\n")):
            key = line.strip(WHITE_SPACE).lower()
            if len(key) >= least and (key.isascii() or len(key.decode()) >= least):
                digest = hashlib.blake2b(key, digest_size=16).digest()
                keys.append({"at": at, "high": int.from_bytes(digest[:8], "big", signed=True),
                             "low": int.from_bytes(digest[8:], "big", signed=True)})
        result.append(keys)
    return pa.array(result, pa.list_(pa.struct([("at", pa.int32()), ("high", pa.int64()), ("low", pa.int64())])))


def lines_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 10) -> DataFrame:
    """(doc, content, at, high, low): every line of at least ``min_length`` characters of rows with an id."""
    keys = _line_keys(F.col(text), F.lit(min_length))
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc"), F.xxhash64(text).alias("content"), keys.alias("keys"))
    return rows.select("doc", "content", F.inline("keys"))


class LineIndex:
    """The hashes of all lines seen so far, as levels of sorted runs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def _seen(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``lines`` and return those to drop: (doc, content, at).

        A line goes if an earlier batch holds its key, or a document of this batch with a smaller id does.
        """
        owners = lines.groupBy(KEY).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        seen = self._seen()
        if seen is None:
            owners = owners.withColumn("seen", F.lit(False))
        else:
            owners = owners.join(seen.withColumn("found", F.lit(True)), KEY, "left").withColumn(
                "seen", F.coalesce("found", F.lit(False))).drop("found")
        owners = stored(owners.sortWithinPartitions(KEY), "line-runs")
        self._add_run(0, owners.where("not seen").select(KEY))
        repeated = owners.where("seen or first < last").select(*KEY, "first", "seen")
        return lines.join(repeated, KEY).where("seen or first < doc").select("doc", "content", "at")

    def _add_run(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_IN:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._add_run(level + 1, stored(merged.repartition(*KEY).sortWithinPartitions(KEY), "line-runs"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 10,
                           batches: int = 4, into: str = "lines") -> DataFrame:
    """``docs`` with a struct of ``total``, ``dropped`` (line counts) and ``kept`` (the text without repeated lines).

    A line of at least ``min_length`` characters, without outer white space and with A-Z lower-cased, stays only in
    the document with the smallest id that holds it.  Documents pass in ``batches`` of ascending ids; the number
    changes the work of each batch, never the result.  A null text counts as one empty line, and a row without an
    id keeps all its lines.  A column named ``into`` is replaced; all others and all rows stay.
    """
    lines = stored(lines_of(docs, doc_id, text, min_length), "lines")
    shares = F.array(*[F.lit(i / batches) for i in range(1, batches)])
    borders = lines.agg(F.percentile_approx("doc", shares, 1000)).first()[0] if batches > 1 else []
    borders = [None, *sorted(set(borders or [])), None]
    index = LineIndex(docs.sparkSession)
    drops = []
    for low, high in zip(borders, borders[1:]):
        batch = lines if low is None else lines.where(F.col("doc") > low)
        drops.append(index.add(batch if high is None else batch.where(F.col("doc") <= high)))
    dropped = reduce(DataFrame.unionByName, drops).groupBy("doc", "content").agg(F.collect_set("at").alias("at"))

    rows = with_row(docs, F.col(doc_id).cast("bigint").alias("doc"), F.xxhash64(text).alias("content"))
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    parts = F.split(whole, "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "at"), lambda i: F.get(parts, i))
    result = F.struct(F.size(parts).cast("bigint").alias("total"),
                      F.coalesce(F.size("at"), F.lit(0)).cast("bigint").alias("dropped"),
                      F.when(F.col("at").isNull(), whole).otherwise(F.array_join(kept, "\n")).alias("kept"))
    return from_row(rows.join(dropped, ["doc", "content"], "left"), docs, result, into)
