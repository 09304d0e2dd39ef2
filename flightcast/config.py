"""Session settings and the shared folder that jobs write their tables to.

Jobs that persist results (extracts, clean tables, quarantines, models, split
assignments, stream checkpoints) write below one *work root*.  On a cluster
that root is the shared folder named by ``spark.checkpoint.dir``; jobs read it
from the session.  Only a local session that has no such setting gets a fresh
folder of its own, so a test or a laptop run still works.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a cluster submission should carry; tests use the same ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Daily per-key tables (keys x days) are small next to the flights they join;
    # AQE broadcasts a side only when its measured size is under this bound.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORK_ROOT_CONF = "spark.flightcast.work.root"


def build_session(master: str | None = None, app_name: str = "flightcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run the actions of a block with one setting changed; the session's own value returns afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def folders_written_at_once(spark: SparkSession, folders: int):
    """Let every task of a partitioned write keep up to ``folders`` files open, instead of sorting its rows by folder.

    The sort would hold or spill all rows of a task.  Tasks that meet more folders sort only what is left.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for a local session."""
    found = _checkpoint_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for checkpoints and outputs")
    local = tempfile.mkdtemp(prefix="flightcast-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark) or local


def work_root(spark: SparkSession) -> str:
    """``spark.flightcast.work.root`` when set, else the shared checkpoint folder."""
    return spark.conf.get(WORK_ROOT_CONF, None) or ensure_checkpoint_dir(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """The output folder of ``job`` below the work root.

    The folder is stable, so a rerun of a job replaces its earlier output.
    """
    return os.path.join(work_root(spark), "flightcast-out", job)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work root for one run's intermediate tables."""
    return os.path.join(work_root(spark), "flightcast-scratch", job, uuid.uuid4().hex[:12])


def materialize(df):
    """Cut a long lineage: write ``df`` to the shared folder and continue from the stored rows.

    Model jobs read their feature rows several times (statistics, fitting,
    scoring); reading stored rows is cheaper than recomputing the plan, and a lost
    executor then re-reads them instead of recomputing every join.  Parquet takes a
    fraction of a checkpoint's space, as flags and daily values repeat, and each
    reader loads only its own columns.
    """
    return stored(df, "rows")


def stored(df, job: str, **options: str):
    """``df`` written as Parquet to a new scratch folder and read back, for results that several steps read."""
    path = scratch_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_day(df, job: str):
    """:func:`stored` for joins whose keys all hold the day: rows that lie together by day stay where they are.

    By default Spark moves the rows again for each join, to deal them out by all of its keys.
    """
    with session_setting(df.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        return stored(df, job, compression="zstd")


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_folder) for each entry of ``path`` on any filesystem Spark can reach; empty if missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder or a pattern) on a filesystem Spark can reach."""
    if any(ch in path for ch in "*?["):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
