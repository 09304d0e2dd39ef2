"""Reading the input tables with their declared schemas.

Every table is read as Parquet from ``{folder}/{name}.parquet`` (a file or a
folder of part files).  The declared schema is enforced by name: each declared
column is cast to its declared type, a missing column is an error, and extra
columns are dropped.  Catalyst prunes the casts' unused columns, so a job that
needs three columns still reads three columns from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from flightcast.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def nan_to_null(column: Column) -> Column:
    """NaN is a missing value here, as in the source systems; Spark would treat it as a number."""
    return F.nanvl(column, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: StructType, nan_as_null: bool = True) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, NaN as null."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, (DoubleType, FloatType)):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one input table with its declared schema."""
    raw = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return raw
    return conform(raw, schema, nan_as_null)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table exactly as stored, without schema enforcement."""
    return spark.read.parquet(table_path(folder, name))
