"""History jobs: daily per-key series and week-old rolling means attached to flights.

Each job reads the tables under ``folder`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in SQL over views named after the
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.config import stored_by_day
from flightcast.operators.history import RollingSpec, attach_histories, keyed_history
from flightcast.schemas import ID_COLUMNS
from flightcast.sources.tables import read_table

ID_SQL = "f.fl_date, f.mkt_unique_carrier, f.mkt_carrier_fl_num, f.origin_airport_id, f.dest_airport_id, f.crs_dep_time, f.tail_num"
TAIL_KEY_SQL = r"CASE WHEN regexp_matches(tail_num, '^\s*$') THEN NULL ELSE tail_num END"


def _rolled_sql(name: str, key: str, agg: str, days: int = 7, shift: int = 7) -> str:
    """A CTE body: one row per (k, fl_date) with the rolled value ``x``."""
    return (f"SELECT k, fl_date, CASE WHEN count(v) OVER w >= 2 THEN avg(v) OVER w END AS x FROM "
            f"(SELECT {key} AS k, fl_date, {agg} AS v FROM flights WHERE {key} IS NOT NULL GROUP BY 1, 2) "
            f"WINDOW w AS (PARTITION BY k ORDER BY fl_date ROWS BETWEEN {shift + days - 1} PRECEDING AND {shift} PRECEDING)")


def _attach_sql(features: list[tuple[str, str, str]]) -> str:
    """Flights left-joined to one rolled CTE per (name, key, daily aggregate)."""
    ctes = ",\n".join(f"r{i} AS ({_rolled_sql(n, k, a)})" for i, (n, k, a) in enumerate(features))
    cols = ", ".join(f"r{i}.x AS {n}" for i, (n, _, _) in enumerate(features))
    joins = " ".join(
        f"LEFT JOIN r{i} ON ({k.replace('tail_num', 'f.tail_num') if k == TAIL_KEY_SQL else 'f.' + k}) = r{i}.k "
        f"AND f.fl_date = r{i}.fl_date" for i, (_, k, _) in enumerate(features))
    return f"WITH {ctes}\nSELECT {ID_SQL}, {cols} FROM flights f {joins}"


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


# --- daily series -------------------------------------------------------------

def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay per origin airport and day, with the number of values averaged."""
    f = _flights(spark, folder)
    return (f.where(F.col("origin_airport_id").isNotNull())
            .groupBy("origin_airport_id", "fl_date")
            .agg(F.avg("dep_delay").alias("dep_delay_mean"), F.count("dep_delay").alias("n_values")))


DAILY_MEAN_SQL = """
SELECT origin_airport_id, fl_date, avg(dep_delay) AS dep_delay_mean, count(dep_delay) AS n_values
FROM flights WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per origin airport and day (rows with a marketing carrier); days without flights are absent."""
    f = _flights(spark, folder)
    return (f.where(F.col("origin_airport_id").isNotNull())
            .groupBy("origin_airport_id", "fl_date")
            .agg(F.count("mkt_carrier").alias("n_flights")))


DAILY_TRAFFIC_SQL = """
SELECT origin_airport_id, fl_date, count(mkt_carrier) AS n_flights
FROM flights WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unshifted 7-observed-day rolling mean of the origin's daily mean departure delay."""
    spec = RollingSpec("dep_delay", "dep_delay_roll7", days=7, shift=0)
    h = keyed_history(_flights(spark, folder), "origin_airport_id", [spec], keep_daily=True)
    return h.select("origin_airport_id", "fl_date", F.col(spec.daily_name).alias("dep_delay_mean"), spec.name)


ROLLING_MEAN_SQL = """
SELECT k AS origin_airport_id, fl_date, v AS dep_delay_mean,
       CASE WHEN count(v) OVER w >= 2 THEN avg(v) OVER w END AS dep_delay_roll7
FROM (SELECT origin_airport_id AS k, fl_date, avg(dep_delay) AS v FROM flights
      WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY k ORDER BY fl_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def lagged_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """7-observed-day rolling mean of the origin's daily mean departure delay, 7 observed days back."""
    spec = RollingSpec("dep_delay", "dep_delay_roll7_lag7", days=7, shift=7)
    h = keyed_history(_flights(spark, folder), "origin_airport_id", [spec], keep_daily=True)
    return h.select("origin_airport_id", "fl_date", F.col(spec.daily_name).alias("dep_delay_mean"), spec.name)


LAGGED_ROLLING_MEAN_SQL = """
SELECT k AS origin_airport_id, fl_date, v AS dep_delay_mean,
       CASE WHEN count(v) OVER w >= 2 THEN avg(v) OVER w END AS dep_delay_roll7_lag7
FROM (SELECT origin_airport_id AS k, fl_date, avg(dep_delay) AS v FROM flights
      WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY k ORDER BY fl_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
"""


def overloaded_airport(spark: SparkSession, folder: str, threshold: float = 20.0) -> DataFrame:
    """Origin airport-days whose week-old rolling taxi-out time exceeds ``threshold`` minutes."""
    spec = RollingSpec("taxi_out", "taxi_out_7d")
    h = keyed_history(_flights(spark, folder), "origin_airport_id", [spec])
    flag = F.coalesce((F.col("taxi_out_7d") > F.lit(threshold)).cast("int"), F.lit(0))
    return h.select("origin_airport_id", "fl_date", "taxi_out_7d", flag.alias("overloaded"))


OVERLOADED_AIRPORT_SQL = """
SELECT k AS origin_airport_id, fl_date, x AS taxi_out_7d, CASE WHEN x > 20.0 THEN 1 ELSE 0 END AS overloaded
FROM (""" + _rolled_sql("taxi_out_7d", "origin_airport_id", "avg(taxi_out)") + ")"


# --- features attached to flights -----------------------------------------------

TAXI_PLAN = [
    ("origin_airport_id", [RollingSpec("taxi_out", "taxi_out_7d_by_origin")]),
    ("dest_airport_id", [RollingSpec("taxi_in", "taxi_in_7d_by_dest")]),
    ("mkt_carrier_fl_num", [RollingSpec("taxi_out", "taxi_out_7d_by_fl_num"),
                            RollingSpec("taxi_in", "taxi_in_7d_by_fl_num")]),
]


def _attach_job(spark: SparkSession, folder: str, plan, measures: list[str]) -> DataFrame:
    f = _flights(spark, folder).select(*ID_COLUMNS, *measures)
    several = len(plan) > 1
    out = attach_histories(f.repartition("fl_date") if several else f, plan, history=f)
    out = out.select(*ID_COLUMNS, *[s.name for _, specs in plan for s in specs])
    return stored_by_day(out, "histories") if several else out


def rolling_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Week-old rolling taxi-out and taxi-in times by airport and by flight number, per flight."""
    return _attach_job(spark, folder, TAXI_PLAN, ["taxi_out", "taxi_in"])


ROLLING_TAXI_SQL = _attach_sql([
    ("taxi_out_7d_by_origin", "origin_airport_id", "avg(taxi_out)"),
    ("taxi_in_7d_by_dest", "dest_airport_id", "avg(taxi_in)"),
    ("taxi_out_7d_by_fl_num", "mkt_carrier_fl_num", "avg(taxi_out)"),
    ("taxi_in_7d_by_fl_num", "mkt_carrier_fl_num", "avg(taxi_in)"),
])

TRAFFIC_PLAN = [
    ("origin_airport_id", [RollingSpec("mkt_carrier", "flights_7d_by_origin", agg="count")]),
    ("dest_airport_id", [RollingSpec("mkt_carrier", "flights_7d_by_dest", agg="count")]),
]


def rolling_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Week-old rolling mean of daily flight counts at the origin and destination, per flight."""
    return _attach_job(spark, folder, TRAFFIC_PLAN, ["mkt_carrier"])


ROLLING_TRAFFIC_SQL = _attach_sql([
    ("flights_7d_by_origin", "origin_airport_id", "count(mkt_carrier)"),
    ("flights_7d_by_dest", "dest_airport_id", "count(mkt_carrier)"),
])

DEP_DELAY_PLAN = [("origin_airport_id", [RollingSpec("dep_delay", "dep_delay_7d_by_origin")])]


def rolling_dep_delay(spark: SparkSession, folder: str) -> DataFrame:
    """The origin airport's rolling mean departure delay of a week earlier, per flight."""
    return _attach_job(spark, folder, DEP_DELAY_PLAN, ["dep_delay"])


ROLLING_DEP_DELAY_SQL = _attach_sql([("dep_delay_7d_by_origin", "origin_airport_id", "avg(dep_delay)")])

DEP_DELAY_TAIL_PLAN = [("tail_num", [RollingSpec("dep_delay", "dep_delay_7d_by_tail")])]


def rolling_dep_delay_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The aircraft's rolling mean departure delay of a week earlier, per flight."""
    return _attach_job(spark, folder, DEP_DELAY_TAIL_PLAN, ["dep_delay"])


ROLLING_DEP_DELAY_TAIL_SQL = _attach_sql([("dep_delay_7d_by_tail", TAIL_KEY_SQL, "avg(dep_delay)")])

ARR_DELAY_PLAN = [
    ("origin_airport_id", [RollingSpec("arr_delay", "arr_delay_7d_by_origin")]),
    ("dest_airport_id", [RollingSpec("arr_delay", "arr_delay_7d_by_dest")]),
    ("tail_num", [RollingSpec("arr_delay", "arr_delay_7d_by_tail")]),
    ("mkt_carrier_fl_num", [RollingSpec("arr_delay", "arr_delay_7d_by_fl_num")]),
]


def rolling_arr_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Week-old rolling mean arrival delays by origin, destination, aircraft and flight number."""
    return _attach_job(spark, folder, ARR_DELAY_PLAN, ["arr_delay"])


ROLLING_ARR_DELAY_SQL = _attach_sql([
    ("arr_delay_7d_by_origin", "origin_airport_id", "avg(arr_delay)"),
    ("arr_delay_7d_by_dest", "dest_airport_id", "avg(arr_delay)"),
    ("arr_delay_7d_by_tail", TAIL_KEY_SQL, "avg(arr_delay)"),
    ("arr_delay_7d_by_fl_num", "mkt_carrier_fl_num", "avg(arr_delay)"),
])

ROUTE_PLAN = [(("origin_airport_id", "dest_airport_id"), [RollingSpec("arr_delay", "arr_delay_7d_by_route")])]


def delay_history_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """The route's rolling mean arrival delay of a week earlier, per flight; each direction is a route of its own."""
    return _attach_job(spark, folder, ROUTE_PLAN, ["arr_delay"])


DELAY_HISTORY_BY_ROUTE_SQL = f"""
WITH daily AS (SELECT origin_airport_id AS o, dest_airport_id AS d, fl_date AS day, avg(arr_delay) AS v FROM flights
               WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
rolled AS (SELECT o, d, day, CASE WHEN count(v) OVER w >= 2 THEN avg(v) OVER w END AS x FROM daily
           WINDOW w AS (PARTITION BY o, d ORDER BY day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING))
SELECT {ID_SQL}, x AS arr_delay_7d_by_route FROM flights f
LEFT JOIN rolled ON f.origin_airport_id = o AND f.dest_airport_id = d AND f.fl_date = day
"""
