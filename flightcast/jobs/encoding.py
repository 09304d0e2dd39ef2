"""Per-row encoding jobs: every flight keeps its row (repeats included) and gains feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.functions.dates import date_ordinal as day_number, month_flags, season_flags
from flightcast.functions.encoders import one_hot
from flightcast.functions.interactions import hashed_interaction_columns, interaction_columns
from flightcast.functions.labels import late_label
from flightcast.jobs.history import TAXI_PLAN
from flightcast.operators.cleaning import drop_nulls as drop_null_rows
from flightcast.operators.cleaning import select_features as project_features
from flightcast.operators.history import attach_histories
from flightcast.schemas import DEFAULT_MODEL_COLUMNS, ID_COLUMNS
from flightcast.sources.tables import read_table

ID_SQL = "fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, tail_num"
MODEL_SQL = ("fl_date, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, crs_arr_time, "
             "crs_elapsed_time, distance, arr_delay")
ORDINAL_SQL = "(fl_date - DATE '0001-01-01' + 1)"


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def date_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its date as a proleptic Gregorian day number."""
    f = _flights(spark, folder)
    return f.select(*ID_COLUMNS, day_number(F.col("fl_date")).alias("fl_date_ordinal"))


DATE_ORDINAL_SQL = f"SELECT {ID_SQL}, CAST({ORDINAL_SQL} AS BIGINT) AS fl_date_ordinal FROM flights"


def month_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with twelve month flags."""
    return _flights(spark, folder).select(*ID_COLUMNS, *month_flags("fl_date"))


MONTH_DUMMIES_SQL = ("SELECT " + ID_SQL + ", "
                     + ", ".join(f"CAST(month(fl_date) = {m} AS INTEGER) AS month_{m}" for m in range(1, 13))
                     + " FROM flights")


def season_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with four season flags (winter is December to February)."""
    return _flights(spark, folder).select(*ID_COLUMNS, *season_flags("fl_date"))


SEASON_DUMMIES_SQL = f"""
SELECT {ID_SQL},
  CAST(month(fl_date) IN (12, 1, 2) AS INTEGER) AS season_winter,
  CAST(month(fl_date) IN (3, 4, 5) AS INTEGER) AS season_spring,
  CAST(month(fl_date) IN (6, 7, 8) AS INTEGER) AS season_summer,
  CAST(month(fl_date) IN (9, 10, 11) AS INTEGER) AS season_autumn
FROM flights
"""

# Cancellation reasons: A carrier, B weather, C national air system, D security.
CANCELLATION_CODES = ["A", "B", "C", "D"]


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with one flag per cancellation reason; null or unknown codes give all zeros."""
    f = _flights(spark, folder)
    return f.select(*ID_COLUMNS, "cancellation_code", *one_hot("cancellation_code", CANCELLATION_CODES))


ONE_HOT_ENCODE_SQL = ("SELECT " + ID_SQL + ", cancellation_code, "
                      + ", ".join(f"CASE WHEN cancellation_code = '{c}' THEN 1 ELSE 0 END AS cancellation_code_{c.lower()}"
                                  for c in CANCELLATION_CODES)
                      + " FROM flights")


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with products of its day number, airport ids and flight number."""
    return _flights(spark, folder).select(*ID_COLUMNS, *interaction_columns("fl_date"))


INTERACTION_FEATURES_SQL = f"""
SELECT {ID_SQL},
  CAST({ORDINAL_SQL} AS DOUBLE) * origin_airport_id AS orig_air_x_date,
  CAST({ORDINAL_SQL} AS DOUBLE) * dest_airport_id AS dest_air_x_date,
  CAST({ORDINAL_SQL} AS DOUBLE) * mkt_carrier_fl_num AS fl_num_x_date,
  CAST(mkt_carrier_fl_num AS DOUBLE) * origin_airport_id AS fl_num_x_orig_air,
  CAST(mkt_carrier_fl_num AS DOUBLE) * dest_airport_id AS fl_num_x_dest_air
FROM flights
"""


def hashed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with products of a stable tail-number hash and its date, airports and taxi history."""
    f = _flights(spark, folder).select(*ID_COLUMNS, "taxi_out", "taxi_in")
    taxi = [TAXI_PLAN[0], TAXI_PLAN[1]]
    with_taxi = attach_histories(f, taxi)
    return with_taxi.select(*ID_COLUMNS, *hashed_interaction_columns("fl_date"))


def _taxi_cte(key: str, measure: str) -> str:
    return (f"SELECT k, fl_date, CASE WHEN count(v) OVER w >= 2 THEN avg(v) OVER w END AS x FROM "
            f"(SELECT {key} AS k, fl_date, avg({measure}) AS v FROM flights WHERE {key} IS NOT NULL GROUP BY 1, 2) "
            f"WINDOW w AS (PARTITION BY k ORDER BY fl_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)")


HASHED_INTERACTIONS_SQL = f"""
WITH o AS ({_taxi_cte('origin_airport_id', 'taxi_out')}),
     d AS ({_taxi_cte('dest_airport_id', 'taxi_in')}),
     h AS (SELECT f.*, o.x AS tout, d.x AS tin,
             CASE WHEN f.tail_num IS NULL OR regexp_matches(f.tail_num, '^\\s*$') THEN NULL
                  ELSE CAST(('0x' || substr(md5(f.tail_num), 1, 8)) AS UBIGINT) END AS hv,
             CAST((f.fl_date - DATE '0001-01-01' + 1) AS DOUBLE) AS dn
           FROM flights f
           LEFT JOIN o ON f.origin_airport_id = o.k AND f.fl_date = o.fl_date
           LEFT JOIN d ON f.dest_airport_id = d.k AND f.fl_date = d.fl_date)
SELECT {ID_SQL},
  CAST(hv AS DOUBLE) * dn AS tail_x_date,
  CAST(hv AS DOUBLE) * dn * dest_airport_id AS tail_x_dest_air,
  CAST(hv AS DOUBLE) * dn * origin_airport_id AS tail_x_orig_air,
  CAST(hv AS DOUBLE) * tout AS taxi_out_7d_x_tail,
  CAST(hv AS DOUBLE) * tin AS taxi_in_7d_x_tail
FROM h
"""


def delay_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its arrival delay and the binary late-arrival label (missing delay is on time)."""
    f = _flights(spark, folder)
    return f.select(*ID_COLUMNS, "arr_delay", late_label(F.col("arr_delay")).alias("arr_delay_late"))


DELAY_LABEL_SQL = f"SELECT {ID_SQL}, arr_delay, CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS arr_delay_late FROM flights"

SCALED_COLUMNS = ["crs_elapsed_time", "distance", "crs_dep_time", "air_time"]


def standard_scaled(df: DataFrame, columns, fitted_on: DataFrame | None = None, suffix: str = "_scaled"):
    """(x - mean) / population std per column, fitted on ``fitted_on`` (default ``df``).

    Mean and std are scalar subqueries (one merged aggregate); null stays null and
    a constant column scales to 0.
    """
    source = fitted_on if fitted_on is not None else df
    out = []
    for c in columns:
        mean = source.select(F.avg(F.col(c).cast("double"))).scalar()
        std = source.select(F.stddev_pop(F.col(c).cast("double"))).scalar()
        x = F.col(c).cast("double")
        out.append(F.when(x.isNull(), F.lit(None)).when(std == 0, F.lit(0.0))
                   .otherwise((x - mean) / std).alias(f"{c}{suffix}"))
    return out


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its schedule measures standardized (zero mean, unit population std)."""
    f = _flights(spark, folder)
    return f.select(*ID_COLUMNS, *standard_scaled(f, SCALED_COLUMNS))


STANDARD_SCALE_SQL = "SELECT " + ID_SQL + ", " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}_scaled" for c in SCALED_COLUMNS) + " FROM flights"


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flights projected onto the schedule-known model inputs plus the arrival-delay label."""
    return project_features(_flights(spark, folder))


SELECT_FEATURES_SQL = f"SELECT {MODEL_SQL} FROM flights"


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs of the flights that have every one of them present."""
    return drop_null_rows(project_features(_flights(spark, folder)), DEFAULT_MODEL_COLUMNS)


DROP_NULLS_SQL = f"SELECT {MODEL_SQL} FROM flights WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in DEFAULT_MODEL_COLUMNS)
