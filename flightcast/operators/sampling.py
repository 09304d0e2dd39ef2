"""Reproducible splits, exact-size samples and stable paging.

Randomness comes from seeded hashes of row content, never from ``rand()``: the
outcome is then the same whatever the partitioning, retries or executor losses.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcast.config import stored

_UNIT = float(1 << 53)
# Keys of repeated rows that are sent to every task (8 bytes each); more of them are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def uniform_hash(seed: int, *columns: Column) -> Column:
    """A pseudo-random number in [0, 1) from the seed and the values of ``columns``."""
    h = F.xxhash64(F.lit(int(seed)), *columns)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT))


def split_column(df: DataFrame, seed: int, train_ratio: float, columns: Sequence[str] | None = None,
                 name: str = "split") -> Column:
    """'train' or 'test' per row from a seeded hash of all (or the given) columns.

    Rows equal in those columns land on the same side.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.when(uniform_hash(seed, *cols) < F.lit(train_ratio), F.lit("train")).otherwise(F.lit("test")).alias(name)


def fold_column(seed: int, folds: int, *columns: Column) -> Column:
    """Fold number 0 .. folds-1 from a seeded hash (independent of the train/test hash)."""
    return F.floor(uniform_hash(seed * 7919 + 1, *columns) * F.lit(folds)).cast("int")


def exact_sample(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely, reproducible for a seed.

    ``identity`` must tell repeated rows apart (for a file scan: file path and row
    index).  The n rows with the smallest seeded hash are kept; Spark plans this as
    a per-partition top-n and a merge, never a full sort.
    """
    key = _sample_key(seed, *[F.col(c) for c in identity])
    return df.withColumn("_sample_key", key).orderBy("_sample_key", *identity).limit(n).drop("_sample_key")


def _sample_key(seed: int, *identity: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), *identity)


def _may_be_drawn(df: DataFrame, n: int, seed: int) -> DataFrame:
    """The rows that can be among the ``n`` smallest keys of all numbered copies: a few, and all repeated rows.

    The first copies of n different rows already have keys up to a bound, so a row above it can only be drawn as a later
    copy.  Only the keys are shuffled to find both.
    """
    rows = df.withColumn("_first_key", _sample_key(seed, *[F.col(c) for c in df.columns], F.lit(1).cast("bigint")))
    keys = stored(rows.groupBy("_first_key").agg(F.count("*").alias("copies")), "sample-keys")
    bound = keys.orderBy("_first_key").limit(n).agg(F.max("_first_key")).first()[0]
    above = F.col("_first_key") > F.lit(bound)
    repeated = keys.where(above & (F.col("copies") > 1)).select("_first_key")
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_KEYS else repeated
    later = rows.where(above).join(repeated, "_first_key", "left_semi").select(*df.columns)
    return rows.where(~above).select(*df.columns).unionAll(later)


def sample_with_repeats(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, where repeated rows are numbered so that each is its own candidate.

    The draw depends only on the seed and the rows' values, not on files or partitions.
    """
    counted = _may_be_drawn(df, n, seed).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    eligible = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")
    return exact_sample(eligible, n, seed, [*df.columns, "_copy"]).drop("_copy")


def total_order(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def page(df: DataFrame, order: Sequence[str], offset: int, limit: int, number_col: str = "row_number") -> DataFrame:
    """Rows offset+1 .. offset+limit in the given total order, numbered from offset+1.

    Planned as a top-(offset + limit) per partition and a merge; only the page's
    rows are numbered, in one small task.
    """
    head = df.orderBy(*total_order(order)).limit(offset + limit)
    numbered = head.withColumn(number_col, F.row_number().over(Window.orderBy(*total_order(order))).cast("long"))
    return numbered.where(F.col(number_col) > offset)


def sort_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending presentation order, nulls last.  A global sort is a range-partitioned
    shuffle; use it only for output meant to be read in order."""
    return df.orderBy(*total_order(columns))
