"""Streaming jobs over the stored tables: each reads a table as a file stream, runs until
everything available is processed, and returns the maintained table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.config import work_dir
from flightcast.jobs import weather as weather_jobs
from flightcast.schemas import FLIGHTS, WEATHER_RESPONSES
from flightcast.sources.tables import table_path
from flightcast.streaming.aggregates import (airport_daily_counts, file_stream, latest_weather,
                                             run_to_completion)


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    # One checkpoint per source: progress recorded for one folder never applies to another.
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark, job), tag)


def flights_stream_airport_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per-airport daily flight counts and mean departure delay, maintained from the flights stream."""
    source = table_path(folder, "flights")
    base = _job_dir(spark, "flights_stream_airport_daily", source)
    out = os.path.join(base, "table")
    stream = file_stream(spark, source, FLIGHTS)
    stream = stream.withColumn("dep_delay", F.nanvl("dep_delay", F.lit(None).cast("double")))
    run_to_completion(airport_daily_counts(stream), out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out)


FLIGHTS_STREAM_AIRPORT_DAILY_SQL = """
SELECT origin_airport_id, fl_date, count(*) AS n_flights, avg(dep_delay) AS mean_dep_delay
FROM flights WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""


def weather_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per city-day weather kept current from the stream of weather-service answers."""
    source = table_path(folder, "weather_responses")
    base = _job_dir(spark, "weather_stream_upsert", source)
    out = os.path.join(base, "table")
    run_to_completion(latest_weather(file_stream(spark, source, WEATHER_RESPONSES)), out,
                      os.path.join(base, "checkpoint"))
    return spark.read.parquet(out)


WEATHER_STREAM_UPSERT_SQL = """WITH """ + weather_jobs._PARSED_CTE + """
SELECT fl_date, city_name, wspd, visibility, weathertype, conditions, request_id, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fl_date, city_name ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM parsed WHERE parsed) WHERE rn = 1"""
