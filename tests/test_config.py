"""Stored intermediate rows: the same rows, in little space."""

import os

from flightcast.config import materialize, work_root


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder.removeprefix("file:")) for f in files)


def test_stored_rows_take_little_space_for_flags(spark):
    flags = spark.range(20_000).selectExpr("id", *[f"cast(id % 12 = {i} as int) flag{i}" for i in range(20)])
    before = _size(work_root(spark))
    stored = materialize(flags)
    assert _size(work_root(spark)) - before < 20_000 * 20 * 2
    assert stored.dtypes == flags.dtypes and stored.exceptAll(flags).isEmpty() and stored.count() == 20_000
