"""Plan shape of the flagship feature table: no Python, partitioned windows, pruned scans."""

import os

from conftest import data_root
from flightcast.plans.features import BOOSTED, feature_table
from flightcast.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    ft = feature_table(read_table(spark, folder, "flights"), read_table(spark, folder, "weather"),
                       read_table(spark, folder, "holidays"), BOOSTED)
    plan = _plan(ft)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Window [") == 4                 # one window pass per history key
    assert "SinglePartition" not in plan               # every window is partitioned by its key
    assert plan.count("Join") >= 7 and "CartesianProduct" not in plan
    assert len(ft.columns) == 8 + 1 + 53
    assert ft.count() == read_table(spark, folder, "flights").count()
