"""Every job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from compare import assert_same
from conftest import data_root

MODULES = ["history", "encoding", "cleaning", "profiling", "evaluation", "weather", "ingest", "streams", "schedule"]
NOT_QUERIES = {"ID_SQL", "MODEL_SQL", "ORDINAL_SQL", "TAIL_KEY_SQL", "CLEAN_WEATHER_SQL"}


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"flightcast.jobs.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr not in NOT_QUERIES:
                out.append((mod_name, attr[:-4].lower()))
    return out


CASES = _cases()


def test_every_reference_has_a_job():
    for mod_name, name in CASES:
        assert hasattr(importlib.import_module(f"flightcast.jobs.{mod_name}"), name), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,name", CASES)
def test_matches_reference_sql(spark, mod_name, name, folder):
    mod = importlib.import_module(f"flightcast.jobs.{mod_name}")
    path = os.path.join(data_root(), folder)
    assert_same(getattr(mod, name)(spark, path), getattr(mod, name.upper() + "_SQL"), path)
