"""Approximate quantiles stay within their stated rank error; normality flags a skewed sample."""

import os
from collections import defaultdict

from conftest import data_root
from flightcast.jobs import profiling


def _within(values, q, p, slack):
    n = len(values)
    ranks = [j + 1 for j, v in enumerate(values) if v == q]
    return any(abs(j - p * n) <= slack * n + 1 for j in ranks)


def test_airport_quantiles_within_rank_error(spark):
    folder = os.path.join(data_root(), "odd")
    got = {r["origin_airport_id"]: r for r in profiling.approx_delay_quantiles(spark, folder).collect()}
    values = defaultdict(list)
    airports = set()
    for r in spark.read.parquet(f"{folder}/flights.parquet").select("origin_airport_id", "arr_delay").collect():
        if r[0] is None:
            continue
        airports.add(r[0])
        if r[1] is not None:
            values[r[0]].append(r[1])
    assert set(got) == airports
    for airport, row in got.items():
        vals = sorted(values[airport])
        assert row["n"] == len(vals)
        if not vals:
            assert row["median_arr_delay"] is None and row["p90_arr_delay"] is None
            continue
        assert _within(vals, row["median_arr_delay"], 0.5, 0.01)
        assert _within(vals, row["p90_arr_delay"], 0.9, 0.01)


def test_normality_flags_skewed_delays(spark):
    r = profiling.normality_check(spark, os.path.join(data_root(), "sf0.01")).first()
    assert r["skewness"] > 0 and r["jarque_bera"] > 1000


def test_sample_does_not_depend_on_files(spark, tmp_path):
    import os
    from conftest import data_root
    from flightcast.jobs.cleaning import sample_flights
    folder = os.path.join(data_root(), "sf0.001")
    spark.read.parquet(f"{folder}/flights.parquet").repartition(5).write.parquet(f"{tmp_path}/flights.parquet")
    first, second = (sorted(map(str, sample_flights(spark, f, 100).collect())) for f in (folder, str(tmp_path)))
    assert first == second and len(first) == 100
