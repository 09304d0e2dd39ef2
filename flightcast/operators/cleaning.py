"""Cleaning: projections, null handling, interquartile-range fences, outlier removal and imputation.

Fitted statistics (fences, means) stay inside the plan as scalar subqueries, so a
cleaning step is lazy and never collects data to the driver.  Each statistic is
one global aggregate with map-side partial aggregation.

Exact quartiles use ``percentile``, whose partial state holds one entry per
distinct value; that suits delays recorded in whole minutes.  For continuous
columns at very large scale use ``approximate=True`` (a bounded-size sketch).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcast.schemas import DEFAULT_MODEL_COLUMNS

# Width of the fences in interquartile ranges.
FENCE_WIDTH = 1.5
# Relative rank accuracy parameter of the approximate quartile sketch (error about 1 / accuracy).
APPROX_ACCURACY = 10000


def select_features(df: DataFrame, columns: Sequence[str] = DEFAULT_MODEL_COLUMNS) -> DataFrame:
    """Ordered projection onto the model inputs (default: schedule-known columns plus the label)."""
    return df.select(*columns)


def known_in_advance(history: DataFrame, schedule: DataFrame, drop: Sequence[str] = (),
                     label: str | None = "arr_delay") -> list[str]:
    """History columns that the schedule also carries, in history order, minus ``drop``, plus the label."""
    known = set(schedule.columns) - set(drop)
    cols = [c for c in history.columns if c in known]
    if label and label not in cols:
        cols.append(label)
    return cols


def unseen_values(history: DataFrame, schedule: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``schedule`` rows where it is null, and rows whose value no ``history`` row has.

    All columns are compared in one aggregate of their values as text.  Distinct values are counted on each side
    before they meet, so a value that fills half of a table is one row by then.
    """
    def values(df: DataFrame, rows: Column, seen: bool) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        return df.select(F.explode(F.array(*pairs)).alias("pair")).groupBy("pair").agg(
            rows.alias("n"), F.lit(seen).alias("seen"))

    both = values(history, F.lit(0).cast("bigint"), True).unionByName(values(schedule, F.count("*"), False))
    value = both.groupBy("pair").agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
    missing = F.col("pair.value").isNull()
    return value.groupBy("pair.column_name").agg(
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("n_nulls"),
        F.coalesce(F.sum(F.when(~missing & ~F.col("seen"), F.col("n"))), F.lit(0)).alias("n_unseen"))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null among ``subset`` (all columns by default); empty strings are values."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def quartiles(column: str, approximate: bool = False) -> Column:
    """[q1, q3] of the non-null values: exact with linear interpolation, or a sketch estimate."""
    probs = F.array(F.lit(0.25), F.lit(0.75))
    if approximate:
        return F.percentile_approx(F.col(column), probs, APPROX_ACCURACY)
    return F.percentile(F.col(column), probs)


def fence_table(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> DataFrame:
    """One row per column: column_name, n, q1, q3, iqr, lower, upper (all null when n = 0)."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), quartiles(c, approximate).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        q = F.col(f"{c}__q")
        q1, q3 = q[0].cast("double"), q[1].cast("double")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                             q1.alias("q1"), q3.alias("q3")))
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    iqr = F.col("q3") - F.col("q1")
    return long.select("column_name", "n", "q1", "q3", iqr.alias("iqr"),
                       (F.col("q1") - FENCE_WIDTH * iqr).alias("lower"),
                       (F.col("q3") + FENCE_WIDTH * iqr).alias("upper"))


def fences(df: DataFrame, column: str, approximate: bool = False) -> tuple[Column, Column]:
    """(lower, upper) fences of ``column`` as lazily evaluated scalar subqueries."""
    q = df.select(quartiles(column, approximate).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return (q.select(q1 - FENCE_WIDTH * iqr).scalar(), q.select(q3 + FENCE_WIDTH * iqr).scalar())


def inside_fences(column: str, lower: Column, upper: Column) -> Column:
    """Strictly between the fences; a value on a fence, or null, is outside."""
    c = F.col(column)
    return c.isNotNull() & (c > lower) & (c < upper)


def remove_outliers(df: DataFrame, column: str, fitted_on: DataFrame | None = None,
                    approximate: bool = False) -> DataFrame:
    """Rows whose value lies strictly inside the fences fitted on ``fitted_on`` (default ``df``).

    With q1 = q3 the fences coincide and no row survives.
    """
    lower, upper = fences(fitted_on if fitted_on is not None else df, column, approximate)
    return df.where(inside_fences(column, lower, upper))


def trimmed_mean(df: DataFrame, column: str, approximate: bool = False) -> Column:
    """Mean of the values strictly inside the fences, as a scalar subquery (null when none is inside)."""
    lower, upper = fences(df, column, approximate)
    return df.where(inside_fences(column, lower, upper)).select(F.avg(column)).scalar()


def plain_mean(df: DataFrame, column: str) -> Column:
    return df.select(F.avg(column)).scalar()


def impute(df: DataFrame, columns: Sequence[str], include_outliers: bool = False,
           fitted_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls of each column with its mean fitted on ``fitted_on`` (default ``df``).

    The mean is over values strictly inside the fences (``include_outliers=False``)
    or over all non-null values.  All rows stay, outliers included.
    """
    source = fitted_on if fitted_on is not None else df
    fills = {c: (plain_mean(source, c) if include_outliers else trimmed_mean(source, c)) for c in columns}
    return df.withColumns({c: F.coalesce(F.col(c), fill) for c, fill in fills.items()})
