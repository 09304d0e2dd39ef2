"""Ingestion and extraction jobs: each writes its tables below the session's work folder
and returns the clean table as written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightcast.config import work_dir
from flightcast.operators.enrich import clean_weather
from flightcast.schemas import EXTRACT_COLUMNS, FLIGHTS, FLIGHTS_TEST, FUEL, HOLIDAYS, PASSENGERS, WEATHER
from flightcast.sources import ingest, staging
from flightcast.sources.extract import read_extract, write_extract
from flightcast.sources.tables import read_table

# What is extracted by default: calendar 2019 without 31 December, every carrier.
EXTRACT_FROM = "2019-01-01"
EXTRACT_TILL = "2019-12-31"
EXTRACT_CARRIER = "%"


def extract_flights(spark: SparkSession, folder: str, date_from: str = EXTRACT_FROM,
                    date_till: str = EXTRACT_TILL, carrier: str = EXTRACT_CARRIER) -> DataFrame:
    """Flights of a half-open date range and carrier pattern, staged as headered CSV."""
    out = work_dir(spark, "extract_flights")
    write_extract(read_table(spark, folder, "flights"), out, date_from, date_till, carrier)
    return read_extract(spark, out, date_from, date_till, carrier)


def load_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All flights staged as one CSV batch for each quarter, then loaded as one typed table."""
    staged = os.path.join(work_dir(spark, "load_staged_csv"), "staged")
    flights = read_table(spark, folder, "flights").select(*EXTRACT_COLUMNS)
    quarter = F.concat_ws("-", F.year("fl_date"), F.quarter("fl_date"))
    staging.stage_batches(flights, staged, quarter)
    return staging.load_batches(spark, staged, os.path.join(work_dir(spark, "load_staged_csv"), "table"), flights.schema)


# An empty text is a missing value in staged files.
LOAD_STAGED_CSV_SQL = ("SELECT " + ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if f.dataType == StringType() else f.name
    for f in (FLIGHTS[c] for c in EXTRACT_COLUMNS)) + " FROM flights")

EXTRACT_FLIGHTS_SQL = """
SELECT fl_date, mkt_carrier, mkt_carrier_fl_num, tail_num, op_carrier_fl_num, origin_airport_id, origin,
  origin_city_name, dest_airport_id, dest, dest_city_name, crs_dep_time, dep_time, dep_delay, taxi_out,
  wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, cancelled, cancellation_code, diverted,
  dup, crs_elapsed_time, actual_elapsed_time, air_time, flights, distance, carrier_delay, weather_delay,
  nas_delay, security_delay, late_aircraft_delay, first_dep_time, total_add_gtime, longest_add_gtime, no_name
FROM flights WHERE fl_date >= DATE '2019-01-01' AND fl_date < DATE '2019-12-31' AND mkt_carrier LIKE '%'
"""


def _flight_ingest(spark, folder, name, schema, with_outcomes, partitioned):
    raw = read_table(spark, folder, name)
    clean, invalid = ingest.clean_flights(raw, with_outcomes)
    out = work_dir(spark, f"ingest_{name}")
    ingest.write_table(invalid, os.path.join(out, "quarantine"))
    table = os.path.join(out, "clean")
    if partitioned:
        ingest.write_table(ingest.with_year_month(clean), table, partition_by=("year", "month"), together=True)
    else:
        ingest.write_table(clean, table)
    return ingest.read_clean(spark, table, schema)


def ingest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flights validated, repeats collapsed, written partitioned by year and month."""
    return _flight_ingest(spark, folder, "flights", FLIGHTS, True, True)


_CLOCK = "({c} = 2400 OR ({c} >= 0 AND {c} // 100 <= 23 AND {c} % 100 <= 59))"
_VALID_SQL = ("fl_date IS NOT NULL AND mkt_carrier IS NOT NULL AND mkt_carrier_fl_num IS NOT NULL "
              "AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND "
              + _CLOCK.format(c="crs_dep_time") + " AND " + _CLOCK.format(c="crs_arr_time"))

INGEST_FLIGHTS_SQL = ("SELECT DISTINCT * FROM flights WHERE " + _VALID_SQL
                      + " AND cancelled IN (0, 1) AND diverted IN (0, 1)")


def ingest_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled flights validated and repeats collapsed."""
    return _flight_ingest(spark, folder, "flights_test", FLIGHTS_TEST, False, False)


INGEST_SCHEDULE_SQL = "SELECT DISTINCT * FROM flights_test WHERE " + _VALID_SQL


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily city weather with blank conditions nulled, repeats collapsed and conflicting city-days set aside."""
    clean, conflicts = clean_weather(read_table(spark, folder, "weather"))
    out = work_dir(spark, "ingest_weather")
    ingest.write_table(conflicts, os.path.join(out, "quarantine"))
    ingest.write_table(clean, os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "clean")).select(*WEATHER.fieldNames())


INGEST_WEATHER_SQL = r"""
WITH cw0 AS (SELECT DISTINCT fl_date, city_name, wspd, visibility, weathertype,
               CASE WHEN regexp_matches(conditions, '^\s*$') THEN NULL ELSE conditions END AS conditions FROM weather)
SELECT * FROM cw0 WHERE EXISTS (SELECT 1 FROM (SELECT fl_date AS d, city_name AS c FROM cw0 GROUP BY 1, 2 HAVING count(*) = 1) u WHERE u.d = cw0.fl_date AND u.c = cw0.city_name)
"""


def ingest_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday calendar with repeated rows collapsed."""
    clean = ingest.collapse_repeats(read_table(spark, folder, "holidays"))
    out = os.path.join(work_dir(spark, "ingest_holidays"), "clean")
    ingest.write_table(clean, out)
    return spark.read.parquet(out).select(*HOLIDAYS.fieldNames())


INGEST_HOLIDAYS_SQL = "SELECT DISTINCT holiday_date, type, holiday_name FROM holidays"


def ingest_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly segment statistics with repeats collapsed, written partitioned by year and month."""
    clean = ingest.collapse_repeats(read_table(spark, folder, "passengers"))
    out = os.path.join(work_dir(spark, "ingest_passengers"), "clean")
    ingest.write_table(clean, out, partition_by=("year", "month"))
    return ingest.read_clean(spark, out, PASSENGERS)


INGEST_PASSENGERS_SQL = "SELECT DISTINCT * FROM passengers"


def ingest_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly airline fuel figures; airline-months with conflicting filings go to quarantine."""
    clean, conflicts = ingest.conflict_free(read_table(spark, folder, "fuel_comsumption"),
                                            ["airline_id", "year", "month"])
    out = work_dir(spark, "ingest_fuel")
    ingest.write_table(conflicts, os.path.join(out, "quarantine"))
    ingest.write_table(clean, os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "clean")).select(*FUEL.fieldNames())


INGEST_FUEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM fuel_comsumption)
SELECT d.* FROM d JOIN (SELECT airline_id AS a, year AS y, month AS m FROM d GROUP BY 1, 2, 3 HAVING count(*) = 1) u
  ON u.a = d.airline_id AND u.y = d.year AND u.m = d.month
"""
