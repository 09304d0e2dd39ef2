"""The flight feature table as a job of its own, for inspection and for models trained elsewhere."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.config import work_dir
from flightcast.plans.artifacts import write
from flightcast.plans.features import BOOSTED, LABEL, stored_features, with_missing_flags
from flightcast.sources.tables import read_table


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with its 53 model features (history, month, weather, holiday, interactions) and raw label."""
    return stored_features(read_table(spark, folder, "flights"), read_table(spark, folder, "weather"),
                           read_table(spark, folder, "holidays"), features=BOOSTED)


def missing_value_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: how often it is missing, and the mean arrival delay where it is and where it is not.

    The feature table with a flag beside each feature is written for models that need flags; the boosted trees read the
    missing values themselves.
    """
    table = write(with_missing_flags(feature_table(spark, folder), BOOSTED.columns()),
                  os.path.join(work_dir(spark, "missing_value_flags"), "flagged"))
    flags = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}_missing").alias("missing")) for c in BOOSTED.columns()])
    rows = table.select(LABEL, F.explode(flags).alias("flag")).select(LABEL, "flag.*")
    missing = F.col("missing") == 1
    found = rows.groupBy("feature").agg(
        F.count_if(missing).alias("n_missing"), F.avg("missing").alias("missing_share"),
        F.avg(F.when(missing, F.col(LABEL))).alias("mean_arr_delay_missing"),
        F.avg(F.when(~missing, F.col(LABEL))).alias("mean_arr_delay_present"))
    names = spark.createDataFrame([(c,) for c in BOOSTED.columns()], "feature string")
    return names.join(found, "feature", "left").na.fill(0, ["n_missing"])
