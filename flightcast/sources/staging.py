"""CSV batches staged in a folder, and loading each of them once into one typed table.

Every batch is a folder of headered files.  The loader keeps a record beside its table of the files it has read from
each batch: later runs read only batches that are new or were staged again, and these replace their earlier rows.  A
run that stops between writing and recording repeats the same replacement, so no row is lost or loaded twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flightcast.config import folders_written_at_once, list_folder
from flightcast.sources.files import CSV_OPTIONS, READ_OPTIONS
from flightcast.sources.tables import nan_to_null

BATCH = "batch"
LOADED = "_loaded"
# A file with line breaks inside texts is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000
# Batches that a task writes side by side.
OPEN_BATCHES = 32


def stage_batches(df: DataFrame, folder: str, batch: Column) -> None:
    """Write ``df`` as one folder of gzipped CSV files for each value of ``batch``, in place of what is staged there."""
    named = df.withColumn(BATCH, batch.cast("string"))
    options = {**CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    with folders_written_at_once(df.sparkSession, OPEN_BATCHES):
        named.write.mode("overwrite").options(**options).partitionBy(BATCH).csv(folder)


def _staged(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of every staged batch folder."""
    batches = [name for name, is_folder in list_folder(spark, folder) if is_folder and name.startswith(f"{BATCH}=")]
    return {name: sorted(file for file, _ in list_folder(spark, os.path.join(folder, name)) if file[0] not in "._")
            for name in batches}


def _loaded(spark: SparkSession, table: str) -> dict[str, list[str]]:
    record = os.path.join(table, LOADED)
    if not list_folder(spark, record):
        return {}
    latest = spark.read.parquet(record).groupBy("folder").agg(F.max_by("files", "at"))
    return {folder: list(files) for folder, files in latest.collect()}


def load_batches(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """The rows of all batches staged in ``folder``, from the table at ``table``, which is brought up to date first.

    Empty texts and NaN load as null; everything else comes back as it was.
    """
    staged, loaded = _staged(spark, folder), _loaded(spark, table)
    new = {name: files for name, files in staged.items() if loaded.get(name) != files}
    if new:
        typed = StructType([*schema.fields]).add(BATCH, StringType())
        rows = spark.read.schema(typed).options(**READ_OPTIONS, basePath=folder).csv([os.path.join(folder, n) for n in new])
        clean = [nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("double", "float") else f.name
                 for f in schema.fields]
        with folders_written_at_once(spark, OPEN_BATCHES):
            rows.select(*clean, BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                BATCH).parquet(table)
        record = spark.createDataFrame(list(new.items()), "folder string, files array<string>").coalesce(1)
        record.withColumn("at", F.current_timestamp()).write.mode("append").parquet(os.path.join(table, LOADED))
    present = [os.path.join(table, name) for name, _ in list_folder(spark, table) if name in staged]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)
