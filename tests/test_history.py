"""The lagged rolling mean: hand-computed frames, key isolation and row preservation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from flightcast import config
from flightcast.jobs import features, history
from flightcast.operators.history import RollingSpec, attach_histories, keyed_history

D = dt.date


def _rows(spark, data):
    return spark.createDataFrame(data, "k string, fl_date date, v double")


def test_observed_day_positions_and_min_two_values(spark):
    # Key a: days 1, 2, 5 (gap), 6 with a null day; key b: one day.
    df = _rows(spark, [("a", D(2020, 1, 1), 1.0), ("a", D(2020, 1, 1), 3.0), ("a", D(2020, 1, 2), 4.0),
                       ("a", D(2020, 1, 5), None), ("a", D(2020, 1, 6), 10.0), ("b", D(2020, 1, 1), 7.0),
                       (None, D(2020, 1, 1), 100.0), ("  ", D(2020, 1, 1), 50.0)])
    spec = RollingSpec("v", "r", days=2, shift=1)
    got = {(r["k"], r["fl_date"]): r["r"] for r in keyed_history(df, "k", [spec]).collect()}
    # Daily a: 2.0, 4.0, null, 10.0 at positions 1..4; frame = positions i-2 .. i-1.
    assert got[("a", D(2020, 1, 1))] is None
    assert got[("a", D(2020, 1, 2))] is None          # one value only
    assert got[("a", D(2020, 1, 5))] == 3.0            # mean(2, 4)
    assert got[("a", D(2020, 1, 6))] is None           # 4 and null: one value
    assert got[("b", D(2020, 1, 1))] is None
    assert set(k for k, _ in got) == {"a", "b"}        # null and blank keys add nothing


def test_attach_keeps_rows_and_isolates_keys(spark):
    base = [("a", D(2020, 1, d), float(d)) for d in range(1, 20)] + \
           [("b", D(2020, 1, d), float(-d)) for d in range(1, 20)] + [("a", D(2020, 1, 3), 5.0)] * 3 + \
           [(None, D(2020, 1, 4), 1.0)]
    df = _rows(spark, base)
    spec = RollingSpec("v", "r", days=7, shift=7)
    out = attach_histories(df, [("k", [spec])])
    assert out.count() == df.count()
    assert out.where(F.col("k").isNull()).select("r").first()["r"] is None
    changed = _rows(spark, [(k, d, (v * 10 if k == "b" else v)) for k, d, v in base])
    a1 = sorted((r["fl_date"], r["r"]) for r in attach_histories(df, [("k", [spec])]).where("k = 'a'").collect())
    a2 = sorted((r["fl_date"], r["r"]) for r in attach_histories(changed, [("k", [spec])]).where("k = 'a'").collect())
    assert a1 == a2


def test_value_ignores_own_day_and_recent_days(spark):
    days = [("a", D(2020, 2, d), float(d)) for d in range(1, 29)]
    spec = RollingSpec("v", "r", days=7, shift=7)
    before = {r["fl_date"]: r["r"] for r in keyed_history(_rows(spark, days), "k", [spec]).collect()}
    # Change the last 7 observed days: no value up to and including the last day changes.
    edited = [(k, d, v + (1000.0 if d.day > 21 else 0.0)) for k, d, v in days]
    after = {r["fl_date"]: r["r"] for r in keyed_history(_rows(spark, edited), "k", [spec]).collect()}
    assert before == after


def test_routes_are_keys_of_their_own(spark):
    """Made-up flights: 9 days of a route with delay = day, its way back, and one flight without a destination."""
    import datetime as dt
    days = [dt.date(2019, 1, d) for d in range(1, 10)]
    rows = [(d, 1, 2, float(d.day)) for d in days] + [(d, 2, 1, 100.0) for d in days] + [(days[8], 1, None, 5.0)]
    df = spark.createDataFrame(rows, "fl_date date, a int, b int, delay double")
    plan = [(("a", "b"), [RollingSpec("delay", "by_route")]), ("a", [RollingSpec("delay", "by_a")])]
    out = {(r["fl_date"].day, r["a"], r["b"]): r["by_route"] for r in attach_histories(df, plan).collect()}
    assert out[9, 1, 2] == 1.5 and out[9, 2, 1] == 100.0 and out[8, 1, 2] is None and out[9, 1, None] is None
    assert len(out) == 19


def test_flights_move_once_for_all_histories(spark, monkeypatch):
    plans, stored = [], config.stored

    def noted(df, job, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, job, **options)

    monkeypatch.setattr(config, "stored", noted)
    with config.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        history.rolling_arr_delay(spark, os.path.join(data_root(), "sf0.001"))
    moved = [line for line in plans[-1].splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in moved) == 1 and len(moved) == 9


def test_feature_rows_are_not_moved_by_their_keys(spark, monkeypatch):
    plans, stored = [], config.stored

    def noted(df, job, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, job, **options)

    monkeypatch.setattr(config, "stored", noted)
    with config.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        features.feature_table(spark, os.path.join(data_root(), "sf0.001"))
    moved = [line for line in plans[-1].splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in moved) == 1 and not any("_probe_key" in line for line in moved)
