"""Flight extraction by half-open date range and carrier pattern into the staged CSV layout.

The source can be any flights DataFrame: a Parquet table, or a partitioned JDBC
read (:func:`read_jdbc_flights`) whose date predicates the database evaluates.
The extract is written in parts, one folder for each month with its days and carrier
pattern in the name.  A rerun replaces them, and ``resume=True`` skips parts that a
stopped run already finished, so no row is lost or written twice.  Reading names the
range and pattern again and takes exactly their parts, whatever else lies there.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.config import folders_written_at_once, list_folder
from flightcast.schemas import EXTRACT_COLUMNS, FLIGHTS
from pyspark.sql.types import StructType

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
# Texts come back unchanged: a missing value is an empty field and an empty text a quoted one.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader puts for an unquoted empty field before it becomes null; no text consists of it.
READ_NULL = "\0"
FINISHED = "_finished"
EXTRACT_SCHEMA = StructType([FLIGHTS[c] for c in EXTRACT_COLUMNS])


def parse_day(text: str) -> dt.date:
    """A yyyy-mm-dd date; anything else is rejected."""
    if not isinstance(text, str) or not _ISO_DAY.match(text):
        raise ValueError(f"not a yyyy-mm-dd date: {text!r}")
    return dt.date.fromisoformat(text)


def validate_range(date_from: str, date_till: str) -> tuple[dt.date, dt.date]:
    start, end = parse_day(date_from), parse_day(date_till)
    if not start < end:
        raise ValueError(f"date_from {date_from} must be before date_till {date_till}")
    return start, end


def select_extract(flights: DataFrame, date_from: str, date_till: str, carrier: str = "%") -> DataFrame:
    """Rows with date_from <= fl_date < date_till and mkt_carrier LIKE carrier, in the 39-column layout.

    Repeated rows stay repeated: the extract copies, it does not clean.
    """
    start, end = validate_range(date_from, date_till)
    d = F.col("fl_date")
    return (flights.where((d >= F.lit(start)) & (d < F.lit(end)) & F.col("mkt_carrier").like(carrier))
            .select(*EXTRACT_COLUMNS))


def _next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    months, cur = [], dt.date(start.year, start.month, 1)
    while cur < end:
        months.append(cur)
        cur = _next_month(cur)
    return months


def _parts(date_from: str, date_till: str, carrier: str) -> dict[dt.date, str]:
    """Folder name of each month's part: its first day, the day after its last, and the carrier pattern in hex."""
    start, end = validate_range(date_from, date_till)
    return {month: f"{max(month, start)}_{min(_next_month(month), end)}_{carrier.encode().hex()}"
            for month in month_starts(start, end)}


def _finished_parts(spark: SparkSession, path: str) -> set[str]:
    folder = f"{path}/{FINISHED}"
    return {row["part"] for row in spark.read.parquet(folder).collect()} if list_folder(spark, folder) else set()


def write_extract(flights: DataFrame, path: str, date_from: str, date_till: str, carrier: str = "%",
                  resume: bool = False, months_per_write: int = 12) -> None:
    """Write the extract as headered CSV below ``path``, ``months_per_write`` months from each scan of the source.

    A fresh run replaces the whole earlier extract with its first write.  ``resume=True`` keeps the parts that an
    earlier run finished and writes the others anew.
    """
    spark = flights.sparkSession
    parts = _parts(date_from, date_till, carrier)
    done = _finished_parts(spark, path) if resume else set()
    months = [month for month, part in parts.items() if part not in done]
    rows = select_extract(flights, date_from, date_till, carrier)
    for i in range(0, len(months), months_per_write):
        group = months[i:i + months_per_write]
        names = F.create_map(*[F.lit(v) for month in group for v in (month, parts[month])])
        chunk = rows.where((F.col("fl_date") >= F.lit(group[0])) & (F.col("fl_date") < F.lit(_next_month(group[-1]))))
        chunk = chunk.withColumn("part", names[F.trunc("fl_date", "month")]).where("part is not null")
        with folders_written_at_once(spark, months_per_write):
            (chunk.write.mode("overwrite").option("partitionOverwriteMode", "static" if i == 0 and not resume else "dynamic")
             .options(**CSV_OPTIONS).partitionBy("part").csv(path))
        finished = spark.createDataFrame([(parts[month],) for month in group], "part string").coalesce(1)
        finished.write.mode("append").parquet(f"{path}/{FINISHED}")


def read_extract(spark: SparkSession, path: str, date_from: str, date_till: str, carrier: str = "%") -> DataFrame:
    """Read a written extract back with its declared 39-column schema; empty if the range has no rows."""
    parts = {f"part={part}" for part in _parts(date_from, date_till, carrier).values()}
    folders = [os.path.join(path, name) for name, _ in list_folder(spark, path) if name in parts]
    if not folders:
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    return (spark.read.schema(EXTRACT_SCHEMA).options(**CSV_OPTIONS, multiLine=True, nullValue=READ_NULL)
            .csv(folders).select(*EXTRACT_COLUMNS))


def read_jdbc_flights(spark: SparkSession, url: str, table: str, date_from: str, date_till: str,
                      partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Flights from a database table, read in parallel by date ranges on the executors.

    The date bounds become the partition stride; the range filter is pushed to
    the database.  Credentials come from ``properties``, supplied by the caller.
    """
    start, end = validate_range(date_from, date_till)
    df = spark.read.jdbc(url, table, column="fl_date", lowerBound=start.isoformat(),
                         upperBound=end.isoformat(), numPartitions=partitions,
                         properties=properties or {})
    d = F.col("fl_date")
    return df.where((d >= F.lit(start)) & (d < F.lit(end)))
