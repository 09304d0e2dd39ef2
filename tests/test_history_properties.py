"""Random small inputs: the lagged rolling mean equals a direct computation, whatever the partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightcast.operators.history import RollingSpec, attach_histories

BASE = dt.date(2020, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, ""]), st.integers(0, 20),
              st.one_of(st.none(), st.integers(-30, 120).map(float))),
    min_size=1, max_size=60)


def brute_force(rows, days, shift):
    """Per key: daily means by observed day, then the mean of the non-null daily values at
    positions i-(shift+days-1) .. i-shift, null unless two are present."""
    out = {}
    keys = {k for k, _, _ in rows if k not in (None, "")}
    for k in keys:
        by_day = {}
        for kk, d, v in rows:
            if kk == k:
                by_day.setdefault(d, []).append(v)
        ordered = sorted(by_day)
        daily = []
        for d in ordered:
            vals = [v for v in by_day[d] if v is not None]
            daily.append(sum(vals) / len(vals) if vals else None)
        for i, d in enumerate(ordered):
            lo, hi = i - (shift + days - 1), i - shift
            window = [daily[j] for j in range(max(lo, 0), hi + 1) if j >= 0 and daily[j] is not None]
            out[(k, d)] = sum(window) / len(window) if len(window) >= 2 else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, days=st.integers(1, 4), shift=st.integers(0, 3), parts=st.integers(1, 5))
def test_matches_direct_computation(spark, rows, days, shift, parts):
    data = [(k, BASE + dt.timedelta(days=d), v) for k, d, v in rows]
    df = spark.createDataFrame(data, "k string, fl_date date, v double").repartition(parts)
    out = attach_histories(df, [("k", [RollingSpec("v", "r", days=days, shift=shift)])]).collect()
    expected = brute_force(rows, days, shift)
    assert len(out) == len(rows)
    for r in out:
        want = expected.get((r["k"], (r["fl_date"] - BASE).days)) if r["k"] not in (None, "") else None
        if want is None:
            assert r["r"] is None
        else:
            assert r["r"] is not None and abs(r["r"] - want) < 1e-9
