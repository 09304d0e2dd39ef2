"""Streaming daily tables: several micro-batches, late rows, and a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

from flightcast.schemas import FLIGHTS
from flightcast.streaming.aggregates import airport_daily_counts, file_stream, run_to_completion

D = dt.date


def _flight(airport, day, delay):
    # Flight rows made up for the test: only the columns the aggregation reads are set.
    row = {f.name: None for f in FLIGHTS.fields}
    row.update(origin_airport_id=airport, fl_date=day, dep_delay=delay)
    return tuple(row[f.name] for f in FLIGHTS.fields)


def test_late_rows_and_restart(spark):
    base = tempfile.mkdtemp(prefix="flightcast-stream-test-")
    source, out, ck = (os.path.join(base, n) for n in ("in", "out", "ck"))
    batches = [[_flight(1, D(2020, 1, 2), 10.0), _flight(1, D(2020, 1, 2), None)],
               [_flight(1, D(2020, 1, 1), 4.0), _flight(2, D(2020, 1, 2), 6.0)],   # reported late
               [_flight(1, D(2020, 1, 2), 20.0), _flight(None, D(2020, 1, 2), 1.0)]]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, FLIGHTS).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    stream = lambda: file_stream(spark, os.path.join(source, "*"), FLIGHTS)
    run_to_completion(airport_daily_counts(stream()), out, ck)
    first = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(out).collect()}
    assert first[(1, D(2020, 1, 2))] == (2, 10.0) and first[(1, D(2020, 1, 1))] == (1, 4.0)
    # A new file arrives; the restarted query adds only it.
    spark.createDataFrame(batches[2], FLIGHTS).coalesce(1).write.parquet(os.path.join(source, "b2"))
    run_to_completion(airport_daily_counts(stream()), out, ck)
    run_to_completion(airport_daily_counts(stream()), out, ck)
    final = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(out).collect()}
    assert final == {(1, D(2020, 1, 2)): (3, 15.0), (1, D(2020, 1, 1)): (1, 4.0), (2, D(2020, 1, 2)): (1, 6.0)}


def test_small_files_share_a_batch(spark, tmp_path):
    rows = [_flight(i, D(2020, 1, 2), 1.0) for i in range(6)]
    spark.createDataFrame(rows, FLIGHTS).repartition(6).write.parquet(str(tmp_path / "in"))
    run_to_completion(airport_daily_counts(file_stream(spark, str(tmp_path / "in"), FLIGHTS)), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    assert [name for name in os.listdir(tmp_path / "ck/commits") if name.isdigit()] == ["0"]
