"""Staged files and SQL: CSV tables with declared schemas, appends, and SQL text over named tables.

Staged CSV files carry a header and sometimes an unnamed leading index column
(written by single-machine tools).  Reading always uses a declared schema, so no
pass over the data is spent on type inference and every read gets the same types.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

INDEX_COLUMN = "_index"
# Every field is quoted and quotes are doubled, so texts keep their white space, line breaks and backslashes.
CSV_OPTIONS = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "emptyValue": ""}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}


def read_csv_table(spark: SparkSession, path: str, schema: StructType, with_index: bool = False,
                   date_format: str = "yyyy-MM-dd", sep: str = ",", null_value: str = "") -> DataFrame:
    """Read headered CSV with a declared schema; a leading unnamed index column is read and dropped."""
    fields = ([StructField(INDEX_COLUMN, IntegerType(), True)] if with_index else []) + list(schema.fields)
    df = (spark.read.schema(StructType(fields)).options(**READ_OPTIONS).option("sep", sep)
          .option("dateFormat", date_format).option("nullValue", null_value).csv(path))
    return df.drop(INDEX_COLUMN) if with_index else df


def append_csv(df: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Add ``df`` to a CSV folder as new part files, each with a header; earlier files stay."""
    df.write.mode("append").options(**CSV_OPTIONS).option("nullValue", null_value).csv(path)


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL text over the given tables, registered as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
