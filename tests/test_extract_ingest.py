"""Extraction and ingestion: parameter checks, range laws, reruns and idempotence."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from conftest import data_root
from flightcast.jobs import ingest as jobs
from flightcast.sources import extract
from flightcast.sources import ingest
from flightcast.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bad_parameters_are_rejected(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    for a, b in (("2019-1-01", "2019-02-01"), ("2019-02-01", "2019-02-01"), ("2019-03-01", "2019-02-01")):
        with pytest.raises(ValueError):
            extract.select_extract(f, a, b)


def test_adjacent_ranges_combine_and_reruns_replace(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.01"), "flights")
    whole = _rows(extract.select_extract(f, "2019-01-01", "2019-03-01"))
    parts = _rows(extract.select_extract(f, "2019-01-01", "2019-02-10").unionByName(
        extract.select_extract(f, "2019-02-10", "2019-03-01")))
    assert whole == parts
    out = tempfile.mkdtemp(prefix="flightcast-extract-test-")
    extract.write_extract(f, out, "2019-01-01", "2019-03-01")
    extract.write_extract(f, out, "2019-01-01", "2019-03-01")
    extract.write_extract(f, out, "2019-01-01", "2019-03-01", resume=True)
    assert _rows(extract.read_extract(spark, out, "2019-01-01", "2019-03-01")) == whole
    # A rerun over another range replaces the earlier months instead of keeping them.
    extract.write_extract(f, out, "2019-02-01", "2019-03-01")
    assert _rows(extract.read_extract(spark, out, "2019-02-01", "2019-03-01")) == _rows(
        extract.select_extract(f, "2019-02-01", "2019-03-01"))


def test_carrier_pattern_is_like(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    got = extract.select_extract(f, "2018-01-01", "2020-01-01", "Q_").select("mkt_carrier").distinct().collect()
    assert {r[0] for r in got} <= {c[0] for c in f.select("mkt_carrier").distinct().collect() if c[0].startswith("Q")}


def test_ingest_is_idempotent(spark):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "flights")
    clean, invalid = ingest.clean_flights(raw)
    again, invalid_again = ingest.clean_flights(clean)
    assert _rows(clean) == _rows(again) and invalid_again.count() == 0
    assert clean.count() == raw.distinct().count() - invalid.distinct().count()


def test_extract_keeps_texts_unchanged(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights").limit(6)
    # Made-up city names with everything that CSV can mangle.
    names = ["  outer  ", "two\nlines", 'a "quoted", part', "\\N", "", "back\\"]
    rows = [r.asDict() | {"origin_city_name": n, "mkt_carrier": "Q,"} for r, n in zip(f.collect(), names)]
    odd = spark.createDataFrame([tuple(r[c] for c in f.columns) for r in rows], f.schema)
    out = tempfile.mkdtemp(prefix="flightcast-extract-test-")
    extract.write_extract(odd, out, "2018-01-01", "2020-01-01", months_per_write=24)
    assert _rows(extract.read_extract(spark, out, "2018-01-01", "2020-01-01")) == _rows(
        extract.select_extract(odd, "2018-01-01", "2020-01-01"))


def test_resume_completes_partial_months_and_other_carriers(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    out = tempfile.mkdtemp(prefix="flightcast-extract-test-")
    extract.write_extract(f, out, "2019-01-01", "2019-02-10", "A%")
    for wanted in (("2019-01-01", "2019-03-01", "%"), ("2019-01-15", "2019-02-01", "%"), ("2019-01-01", "2019-03-01", "ZZ%")):
        extract.write_extract(f, out, *wanted, resume=True)
        assert _rows(extract.read_extract(spark, out, *wanted)) == _rows(extract.select_extract(f, *wanted))


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("flights", "passengers"):
        read_table(spark, os.path.join(data_root(), "sf0.001"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.extract_flights, jobs.ingest_flights, jobs.ingest_passengers, jobs.load_staged_csv):
        assert job(spark, str(tmp_path)).count() == 0


def test_written_table_holds_the_current_input_only(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    out = tempfile.mkdtemp(prefix="flightcast-ingest-test-")
    for part in (f, f.where("month(fl_date) = 3")):
        ingest.write_table(ingest.with_year_month(part), out, ("year", "month"))
        assert _rows(spark.read.parquet(out).select(f.columns)) == _rows(part)


def test_ingest_jobs_write_their_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    first = _rows(jobs.ingest_flights(spark, folder))
    assert _rows(jobs.ingest_flights(spark, folder)) == first
    assert jobs.ingest_passengers(spark, folder).count() > 0


def test_clean_flights_move_once(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    clean, _ = ingest.clean_flights(raw.unionAll(raw))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and clean.count() == raw.distinct().count()
    ingest.write_table(ingest.with_year_month(clean), str(tmp_path), ("year", "month"), together=True)
    assert spark.read.parquet(str(tmp_path)).count() == clean.count()


def test_extract_writes_months_without_sorting(spark, tmp_path, monkeypatch):
    setting, open_files, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda *a, **k: open_files.append(int(spark.conf.get(setting))) or write(*a, **k))
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    extract.write_extract(f, str(tmp_path), "2019-01-01", "2019-12-31")
    assert open_files == [12] and spark.conf.get(setting) == "0"
