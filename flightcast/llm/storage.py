"""Intermediate tables in the shared folder, sizes of shuffles, and rows carried through joins."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.config import scratch_dir


def stored(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back: later steps and lost executors reread it."""
    path = scratch_dir(df.sparkSession, job)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_text(docs: DataFrame, text: str, chars_per_partition: int) -> int:
    """Partitions that hold at most about ``chars_per_partition`` characters of text each."""
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    return max(shuffle_partitions(docs.sparkSession), math.ceil(chars / chars_per_partition))


def with_row(df: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` beside all of ``df`` in one struct named ``row``, so that no name of ``df`` can clash."""
    return df.select(F.struct("*").alias("row"), *columns)


def from_row(joined: DataFrame, df: DataFrame, column: Column, into: str) -> DataFrame:
    """The columns of ``df`` out of ``row``, with ``column`` added as ``into`` or in place of it."""
    result = joined.select("row", column.alias("result"))
    return result.select(*[F.col("row")[c].alias(c) for c in df.columns if c != into], F.col("result").alias(into))


def give_back_memory() -> None:
    """Return what earlier tasks of this Python worker have freed to the system, where its C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidied(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` for ``mapInArrow`` that gives its memory back when it ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back_memory()

    return run


def tidied_column(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``function`` for ``arrow_udf`` that gives its memory back after each batch."""
    @wraps(function)
    def run(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        give_back_memory()
        return result

    return run
