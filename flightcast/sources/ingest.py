"""Ingestion: enforce declared schemas, quarantine invalid rows, collapse repeats, write clean tables.

Every write replaces the whole earlier table, so the result holds the rows of the
current input only and a rerun never appends.
Spark's commit protocol makes each write atomic, so a stopped run leaves the
previous table in place and the rerun completes it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightcast.operators.enrich import split_conflicts


def is_clock(column: Column) -> Column:
    """Local hhmm clock value: hour 0-23 with minutes 0-59, or exactly 2400 (midnight)."""
    hour, minute = F.floor(column / 100), column % 100
    ok = (column == 2400) | ((column >= 0) & (hour <= 23) & (minute <= 59))
    return F.coalesce(ok, F.lit(False))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def flight_checks(with_outcomes: bool) -> list[tuple[str, Column]]:
    checks = [(f"{c} is null", F.col(c).isNotNull())
              for c in ("fl_date", "mkt_carrier", "mkt_carrier_fl_num", "origin_airport_id", "dest_airport_id")]
    checks += [(f"{c} is not a clock time", is_clock(F.col(c))) for c in ("crs_dep_time", "crs_arr_time")]
    if with_outcomes:
        checks += [(f"{c} is not 0 or 1", F.col(c).isin(0, 1)) for c in ("cancelled", "diverted")]
    return checks


def validate(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    tagged = df.withColumn("_reason", first_failure(checks))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    invalid = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def collapse_repeats(df: DataFrame, by: str | None = None) -> DataFrame:
    """One row per distinct row (null equals null).  Planned as an aggregate with map-side
    partial aggregation, so heavily repeated rows collapse before the shuffle.

    With ``by``, rows move once, to the task of their value in that column, and stay together for a partitioned write.
    """
    return (df.repartition(by) if by else df).dropDuplicates()


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                together: bool = False) -> None:
    """Replace the table at ``path``; folders are written by as many tasks as their size calls for.

    ``together`` says that each task already holds the rows of few folders, so they are written from where they are.
    """
    if partition_by and not together:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def read_clean(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written table with the columns and types of ``schema``; an empty partitioned table has no files to tell them."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def with_year_month(df: DataFrame, date_col: str = "fl_date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def clean_flights(raw: DataFrame, with_outcomes: bool = True) -> tuple[DataFrame, DataFrame]:
    """(distinct valid flights, those of a day in one task; invalid flights with reason)."""
    valid, invalid = validate(raw, flight_checks(with_outcomes))
    return collapse_repeats(valid, by="fl_date"), invalid


def conflict_free(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct rows whose key is unique after collapsing repeats, and the rows of conflicting keys."""
    values = [c for c in df.columns if c not in key]
    clean, conflicts = split_conflicts(df, key, values)
    return clean.select(*df.columns), conflicts.select(*df.columns)
