"""Staged CSV batches: values survive, every batch counts once, and staging a batch again replaces its rows."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flightcast.sources import staging

# How many folders a task writes without sorting its rows; 0 sorts them all.
SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SCHEMA = "name string, day date, delay double, n bigint"
# Made-up texts with everything that CSV can mangle.
TEXTS = ["  outer  ", " ", "\t", "two\nlines", "cr\r\nlf\r", 'a "quoted", part', '"', "\\", "\\N", "NA", "null", "Ærø, é", "#x", "name"]


@pytest.fixture
def rows(spark):
    data = [(text, dt.date(2019, 1 + i % 3, 1), i / 3, 2**53 + i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(data + data[:2] + [(None, None, None, None), ("", None, float("nan"), 1)], SCHEMA)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_values_come_back_whatever_the_batches(spark, rows, tmp_path):
    expected = _sorted(rows.select(F.nullif("name", F.lit("")), "day", F.nanvl("delay", F.lit(None).cast("double")), "n"))
    for i, batch in enumerate((F.month("day"), F.col("n") % 5, F.lit("all"))):
        staged, table = str(tmp_path / f"staged{i}"), str(tmp_path / f"table{i}")
        staging.stage_batches(rows, staged, batch)
        for _ in range(2):
            assert _sorted(staging.load_batches(spark, staged, table, rows.schema)) == expected


def test_only_new_batches_are_read(spark, rows, tmp_path):
    staged, table = str(tmp_path / "staged"), str(tmp_path / "table")
    day = rows.where("day is not null")
    staging.stage_batches(day, staged, F.month("day"))
    assert staging.load_batches(spark, staged, table, rows.schema).count() == day.count()
    files = {f.name for f in (tmp_path / "table").glob("batch=*/*.parquet")}
    more = spark.createDataFrame([("new", dt.date(2019, 9, 9), 1.0, 1)], SCHEMA)
    more.write.options(**staging.CSV_OPTIONS).csv(f"{staged}/batch=9")
    assert staging.load_batches(spark, staged, table, rows.schema).count() == day.count() + 1
    assert files < {f.name for f in (tmp_path / "table").glob("batch=*/*.parquet")}
    staging.stage_batches(more, staged, F.lit("9"))
    assert _sorted(staging.load_batches(spark, staged, table, rows.schema)) == _sorted(more)


def test_batches_are_staged_compressed_and_without_sorting(spark, rows, tmp_path, monkeypatch):
    open_files, write = [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda *a, **k: open_files.append(int(spark.conf.get(SETTING))) or write(*a, **k))
    staging.stage_batches(rows, str(tmp_path), F.month("day"))
    assert open_files[0] >= 4 and spark.conf.get(SETTING) == "0"
    staged = list(tmp_path.glob("batch=*/part-*"))
    assert staged and all(f.name.endswith(".gz") for f in staged)
