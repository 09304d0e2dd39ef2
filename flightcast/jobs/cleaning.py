"""Cleaning jobs: outlier fences, outlier removal, imputation, sampling, splitting and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.operators.cleaning import fence_table, impute, remove_outliers as drop_outliers
from flightcast.operators.cleaning import select_features
from flightcast.operators.sampling import page, sample_with_repeats, split_column
from flightcast.schemas import DEFAULT_MODEL_COLUMNS, FLIGHTS, ID_COLUMNS
from flightcast.sources.tables import read_table

MODEL_SQL = ("fl_date, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, crs_arr_time, "
             "crs_elapsed_time, distance, arr_delay")
FENCE_COLUMNS = ["arr_delay", "dep_delay", "crs_elapsed_time"]


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interquartile-range fences of the delay and duration columns."""
    return fence_table(_flights(spark, folder), FENCE_COLUMNS)


IQR_FENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, "
    f"q3 + 1.5 * (q3 - q1) AS upper FROM (SELECT count({c}) AS n, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.75) AS q3 FROM flights)" for c in FENCE_COLUMNS)

_FENCES_CTE = ("WITH q AS (SELECT quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3 FROM flights), "
               "fe AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)")


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs of the flights whose arrival delay lies strictly inside the fences."""
    return select_features(drop_outliers(_flights(spark, folder), "arr_delay"))


REMOVE_OUTLIERS_SQL = f"{_FENCES_CTE} SELECT {MODEL_SQL} FROM flights, fe WHERE arr_delay > lo AND arr_delay < hi"


def impute_trimmed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs of every flight, missing arrival delays filled with the mean inside the fences."""
    return impute(select_features(_flights(spark, folder)), ["arr_delay"], include_outliers=False)


IMPUTE_TRIMMED_MEAN_SQL = f"""{_FENCES_CTE},
m AS (SELECT avg(arr_delay) AS fill FROM flights, fe WHERE arr_delay > lo AND arr_delay < hi)
SELECT fl_date, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, crs_arr_time,
       crs_elapsed_time, distance, coalesce(arr_delay, fill) AS arr_delay FROM flights, m"""


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs of every flight, missing arrival delays filled with the plain mean."""
    return impute(select_features(_flights(spark, folder)), ["arr_delay"], include_outliers=True)


IMPUTE_MEAN_SQL = """
SELECT fl_date, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, crs_arr_time,
       crs_elapsed_time, distance, coalesce(arr_delay, (SELECT avg(arr_delay) FROM flights)) AS arr_delay
FROM flights"""


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay fences from a bounded-memory quartile sketch, for tables too big for exact quartiles."""
    t = fence_table(_flights(spark, folder), ["arr_delay"], approximate=True)
    return t.select("n", "q1", "q3", "iqr", "lower", "upper")


SAMPLE_CAP = 300.0
SAMPLE_SIZE = 1000
SEED = 17


def sample_flights(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SEED,
                   cap: float = SAMPLE_CAP) -> DataFrame:
    """Exactly min(n, eligible) flights with arrival delay below ``cap``, drawn without replacement.

    Repeated rows are numbered, so each is its own candidate; the draw depends only on
    the seed and the rows' values, not on files or partitions.
    """
    raw = spark.read.parquet(f"{folder}/flights.parquet")
    return sample_with_repeats(raw.where(F.col("arr_delay") < F.lit(cap)), n, seed).select(*DEFAULT_MODEL_COLUMNS)


def train_test_split(spark: SparkSession, folder: str, ratio: float = 0.75, seed: int = SEED) -> DataFrame:
    """Each flight assigned to 'train' or 'test' by a seeded hash of all its columns."""
    f = _flights(spark, folder)
    return f.select(*ID_COLUMNS, split_column(f, seed, ratio))


PAGE_ORDER = ID_COLUMNS + [c for c in FLIGHTS.fieldNames() if c not in ID_COLUMNS]


def flights_page(spark: SparkSession, folder: str, offset: int = 1000, limit: int = 500) -> DataFrame:
    """Rows 1001 to 1500 of the flights in a total, stable order, numbered."""
    return page(_flights(spark, folder), PAGE_ORDER, offset, limit)


FLIGHTS_PAGE_SQL = ("SELECT * FROM (SELECT *, row_number() OVER (ORDER BY "
                    + ", ".join(f"{c} ASC NULLS LAST" for c in PAGE_ORDER)
                    + ") AS row_number FROM flights) WHERE row_number BETWEEN 1001 AND 1500")
