"""Model fits against brute-force answers, and the relations model outputs must satisfy."""

import os

import numpy as np

from conftest import data_root
from flightcast.jobs import models as jobs


def _schedule_matrix(spark, folder):
    from flightcast.plans.models import standardized_rows, SCHEDULE_FEATURES
    from flightcast.sources.tables import read_table
    rows = standardized_rows(read_table(spark, folder, "flights")).collect()
    x = np.array([[r[c] for c in SCHEDULE_FEATURES] for r in rows])
    y = np.array([r["arr_delay"] for r in rows])
    return x, y


def test_ols_matches_least_squares(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r["term"]: r for r in jobs.ols_fit(spark, folder).collect()}
    flights = spark.read.parquet(f"{folder}/flights.parquet").where(
        "arr_delay IS NOT NULL AND crs_elapsed_time IS NOT NULL AND distance IS NOT NULL").collect()
    ordinal = lambda d: d.toordinal()
    x = np.array([[1.0, r["crs_elapsed_time"], r["distance"], r["crs_dep_time"], ordinal(r["fl_date"])]
                  for r in flights])
    y = np.array([r["arr_delay"] for r in flights])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got["intercept"]["n"] == len(y)
    assert abs(got["intercept"]["r2"] - r2) < 1e-6
    fitted = np.array([got[t]["coefficient"] for t in ["intercept", "crs_elapsed_time", "distance",
                                                      "crs_dep_time", "fl_date_ordinal"]])
    assert np.allclose(x @ fitted, x @ beta, atol=1e-4)


def test_grid_ranks_follow_mean_r2(spark):
    rows = jobs.grid_search(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert len(rows) == 36 and sum(r["best"] for r in rows) == 1
    ordered = sorted(rows, key=lambda r: r["rank_r2"])
    assert ordered[0]["best"]
    r2 = [r["mean_r2"] for r in ordered]
    assert all(a >= b for a, b in zip(r2, r2[1:]))


def test_early_stopping_relations(spark):
    rows = jobs.early_stopping(spark, os.path.join(data_root(), "sf0.001")).collect()
    best = rows[0]["best_round"]
    maes = [r["validation_mae"] for r in rows]
    assert len(rows) == min(999, best + 30)
    assert maes[best - 1] == min(maes) and all(m > min(maes) for m in maes[:best - 1])


def test_round_trip_predictions_agree(spark):
    rows = jobs.model_roundtrip(spark, os.path.join(data_root(), "sf0.001")).collect()
    schedule = spark.read.parquet(os.path.join(data_root(), "sf0.001", "flights_test.parquet")).count()
    assert len(rows) == schedule
    for r in rows:
        assert r["prediction_saved"] is not None
        assert abs(r["prediction_saved"] - r["prediction_loaded"]) <= 1e-12 * max(1.0, abs(r["prediction_saved"]))
