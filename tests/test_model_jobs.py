"""Whole model jobs on the smallest tables: their figures follow from the tables that they write."""

import os

import numpy as np
import pytest

from conftest import data_root
from flightcast.config import work_dir
from flightcast.jobs import models as jobs
from flightcast.plans import models
from flightcast.sources.tables import read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def r2(y, predicted):
    return 1 - ((y - predicted) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def written(spark, job, table):
    return spark.read.parquet(os.path.join(work_dir(spark, job), table))


def test_saved_tuned_model_explains_its_predictions(spark, folder):
    tuned = jobs.tuned_linear_model(spark, folder).first()
    rows = jobs.explain_tuned_model(spark, folder).toPandas()
    parts = rows["contributions"].map(lambda items: sum(item["contribution"] for item in items))
    assert np.allclose(rows["intercept"] + parts, rows["predicted_arr_delay"], atol=1e-6)
    assert [item["feature"] for item in rows["contributions"][0]] == sorted(models.TUNED_LINEAR.columns())
    test = written(spark, "tuned_linear_model", "predictions").toPandas()
    assert tuned["test_r2"] == pytest.approx(r2(test["arr_delay"], test["prediction"]))
    assert set(test["prediction"].round(6)) <= set(rows["predicted_arr_delay"].round(6))


def test_larger_feature_sets_never_fit_worse(spark, folder):
    rows = jobs.feature_set_comparison(spark, folder).orderBy("n_features").collect()
    assert [(r["feature_set"], r["n_features"]) for r in rows] == [("short", 3), ("schedule", 8), ("history", 20), ("full", 58)]
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    assert written(spark, "feature_set_comparison", "split").count() == rows[0]["n_train"] + rows[0]["n_test"]
    assert all(a["r2_train"] <= b["r2_train"] + 1e-9 for a, b in zip(rows, rows[1:]))
