"""Weather and holiday jobs: city-days, service requests and answers, enrichment and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import os

from flightcast.config import work_dir
from flightcast.functions.encoders import PROFILE_CONDITIONS, condition_flag
from flightcast.operators import enrich
from flightcast.schemas import ID_COLUMNS
from flightcast.sources import weather_service as ws
from flightcast.sources.tables import read_table

ID_SQL = "f.fl_date, f.mkt_unique_carrier, f.mkt_carrier_fl_num, f.origin_airport_id, f.dest_airport_id, f.crs_dep_time, f.tail_num"

# Weather cleaned as the jobs use it: blank conditions null, repeats collapsed, conflicting city-days dropped.
CLEAN_WEATHER_SQL = r"""
cw0 AS (SELECT DISTINCT fl_date, city_name, wspd, visibility, weathertype,
               CASE WHEN regexp_matches(conditions, '^\s*$') THEN NULL ELSE conditions END AS conditions FROM weather),
cw AS (SELECT cw0.* FROM cw0 JOIN (SELECT fl_date AS d, city_name AS c FROM cw0 GROUP BY 1, 2 HAVING count(*) = 1) u
       ON u.d = cw0.fl_date AND u.c = cw0.city_name)"""


def city_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (date, city) of history and schedule flights that needs weather."""
    return ws.city_dates(read_table(spark, folder, "flights"), read_table(spark, folder, "flights_test"))


CITY_DATES_SQL = """
SELECT DISTINCT fl_date, city_name FROM (
  SELECT fl_date, origin_city_name AS city_name FROM flights UNION ALL SELECT fl_date, dest_city_name FROM flights
  UNION ALL SELECT fl_date, origin_city_name FROM flights_test UNION ALL SELECT fl_date, dest_city_name FROM flights_test)
WHERE city_name IS NOT NULL
"""


def _clean_weather(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clean daily weather, conflicting city-days) of the folder's weather table."""
    return enrich.clean_weather(read_table(spark, folder, "weather"))


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio, condition tokens and condition flags of every clean city-day."""
    clean, _ = _clean_weather(spark, folder)
    return enrich.weather_features(clean)


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with the origin and destination city weather of its day."""
    clean, _ = _clean_weather(spark, folder)
    f = read_table(spark, folder, "flights").select(*ID_COLUMNS, "origin_city_name", "dest_city_name")
    out = enrich.join_weather(f, clean)
    cols = [f"{s}_{c}" for s in ("origin", "dest") for c in
            ("wspd", "visibility", "wspd_visib", "cond_overcast", "cond_partially_cloudy", "cond_rain", "cond_snow")]
    return out.select(*ID_COLUMNS, *cols)


def _side_sql(side: str) -> str:
    flags = ", ".join(
        f"CASE WHEN list_contains(string_split({side[0]}w.conditions, ', '), '{t}') THEN 1 ELSE 0 END AS {side}_cond_{n}"
        for t, n in (("Overcast", "overcast"), ("Partially cloudy", "partially_cloudy"), ("Rain", "rain"), ("Snow", "snow")))
    return (f"{side[0]}w.wspd AS {side}_wspd, {side[0]}w.visibility AS {side}_visibility, "
            f"({side[0]}w.wspd + 0.01) / ({side[0]}w.visibility + 0.01) AS {side}_wspd_visib, {flags}")


JOIN_WEATHER_SQL = f"""WITH {CLEAN_WEATHER_SQL}
SELECT {ID_SQL}, {_side_sql('origin')}, {_side_sql('dest')}
FROM flights f
LEFT JOIN cw ow ON f.fl_date = ow.fl_date AND f.origin_city_name = ow.city_name
LEFT JOIN cw dw ON f.fl_date = dw.fl_date AND f.dest_city_name = dw.city_name
"""

WEATHER_FEATURES_SQL = f"""WITH {CLEAN_WEATHER_SQL}
SELECT fl_date, city_name, (wspd + 0.01) / (visibility + 0.01) AS wspd_visib,
  coalesce(list_sort(list_distinct(list_filter(string_split(conditions, ', '), lambda t: t <> ''))), []) AS cond_tokens,
""" + ",\n".join(
    f"  CASE WHEN list_contains(string_split(conditions, ', '), '{t}') THEN 1 ELSE 0 END AS cond_{t.lower().replace(' ', '_')}"
    for t in PROFILE_CONDITIONS) + "\nFROM cw"


def join_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its date's federal-holiday flag and sorted holiday types."""
    f = read_table(spark, folder, "flights").select(*ID_COLUMNS)
    h = read_table(spark, folder, "holidays")
    return enrich.join_holidays(f, h).select(*ID_COLUMNS, "type_federal_holiday", "holiday_types")


JOIN_HOLIDAYS_SQL = f"""
WITH h AS (SELECT holiday_date, max(CASE WHEN type = 'Federal holiday' THEN 1 ELSE 0 END) AS fed,
                  list_sort(list_distinct(list(type))) AS types FROM holidays GROUP BY 1)
SELECT {ID_SQL}, coalesce(h.fed, 0) AS type_federal_holiday, coalesce(h.types, []) AS holiday_types
FROM flights f LEFT JOIN h ON f.fl_date = h.holiday_date
"""


def delay_by_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay count, mean and late share by the origin city's weather condition of the flight day."""
    clean, _ = _clean_weather(spark, folder)
    f = read_table(spark, folder, "flights").where(F.col("arr_delay").isNotNull()) \
        .select("fl_date", "origin_city_name", "arr_delay")
    joined = f.join(clean.select(F.col("fl_date").alias("_d"), F.col("city_name").alias("_c"), "conditions"),
                    (F.col("fl_date") == F.col("_d")) & (F.col("origin_city_name") == F.col("_c")), "inner")
    d = F.col("arr_delay")
    aggs = []
    for i, t in enumerate(PROFILE_CONDITIONS):
        has = condition_flag(F.col("conditions"), t) == 1
        aggs += [F.count_if(has).alias(f"n{i}"), F.avg(F.when(has, d)).alias(f"m{i}"),
                 F.try_divide(F.count_if(has & (d > 0)).cast("double"), F.count_if(has)).alias(f"l{i}")]
    wide = joined.agg(*aggs)
    rows = [F.struct(F.lit(t).alias("condition"), F.col(f"n{i}").alias("n_flights"),
                     F.col(f"m{i}").alias("mean_arr_delay"), F.col(f"l{i}").alias("late_share"))
            for i, t in enumerate(PROFILE_CONDITIONS)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


DELAY_BY_WEATHER_CONDITION_SQL = f"""WITH {CLEAN_WEATHER_SQL},
j AS (SELECT f.arr_delay, string_split(cw.conditions, ', ') AS toks FROM flights f
      JOIN cw ON f.fl_date = cw.fl_date AND f.origin_city_name = cw.city_name WHERE f.arr_delay IS NOT NULL),
c AS (SELECT * FROM (VALUES {', '.join(f"('{t}')" for t in PROFILE_CONDITIONS)}) v(condition))
SELECT c.condition, count(j.arr_delay) AS n_flights, avg(j.arr_delay) AS mean_arr_delay,
       count(j.arr_delay) FILTER (WHERE j.arr_delay > 0) / nullif(count(j.arr_delay), 0) AS late_share
FROM c LEFT JOIN j ON list_contains(j.toks, c.condition) GROUP BY c.condition
"""


def weather_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored weather-service answer turned into one record, nulls for unusable answers."""
    return ws.parse_responses(read_table(spark, folder, "weather_responses"))


def weather_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Service requests for the city-days that still lack weather and a usable answer."""
    pairs = city_dates(spark, folder)
    parsed = weather_parse(spark, folder)
    requests = ws.missing_requests(pairs, read_table(spark, folder, "weather"), parsed)
    out = os.path.join(work_dir(spark, "weather_requests"), "requests")
    requests.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily weather merged with the newest usable answer per city-day."""
    clean, _ = _clean_weather(spark, folder)
    merged = ws.upsert_weather(clean, weather_parse(spark, folder))
    out = os.path.join(work_dir(spark, "weather_upsert"), "weather")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Stored answers parsed in SQL: the first location in text order, its first value, typed fields.
_PARSED_CTE = """
p0 AS (SELECT request_id, city_name, fl_date, requested_at,
              CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END AS j
       FROM weather_responses),
p1 AS (SELECT *, CASE WHEN j IS NOT NULL AND NOT list_contains(json_keys(j), 'errorCode')
                       AND json_type(j, '$.locations') = 'OBJECT' AND len(json_keys(j, '$.locations')) > 0
                      THEN json_extract(j, '$.locations.*')[1] END AS loc FROM p0),
p2 AS (SELECT *, CASE WHEN json_type(loc, '$.values') = 'ARRAY' AND json_array_length(loc, '$.values') > 0
                      THEN json_extract(loc, '$.values[0]') END AS rec FROM p1),
parsed AS (SELECT request_id, city_name, fl_date, requested_at,
  CASE WHEN json_type(rec, '$.wspd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(rec, '$.wspd') AS DOUBLE) END AS wspd,
  CASE WHEN json_type(rec, '$.visibility') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(rec, '$.visibility') AS DOUBLE) END AS visibility,
  CASE WHEN json_type(rec, '$.weathertype') = 'VARCHAR' THEN json_extract_string(rec, '$.weathertype') END AS weathertype,
  CASE WHEN json_type(rec, '$.conditions') = 'VARCHAR' THEN json_extract_string(rec, '$.conditions') END AS conditions,
  rec IS NOT NULL AS parsed FROM p2)"""

WEATHER_PARSE_SQL = f"WITH {_PARSED_CTE} SELECT * FROM parsed"

WEATHER_REQUESTS_SQL = f"""WITH {_PARSED_CTE},
pairs AS ({CITY_DATES_SQL}),
todo AS (SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.fl_date = p.fl_date AND w.city_name = p.city_name)
         AND NOT EXISTS (SELECT 1 FROM parsed r WHERE r.parsed AND r.fl_date = p.fl_date AND r.city_name = p.city_name))
SELECT fl_date, city_name, city_name AS location, strftime(fl_date, '%Y-%m-%d') || 'T00:00:00' AS start_datetime,
       strftime(fl_date, '%Y-%m-%d') || 'T23:59:00' AS end_datetime, 24 AS aggregate_hours, 'metric' AS unit_group,
       'json' AS content_type, '0:0:00' AS day_start_time, '0:0:00' AS day_end_time
FROM todo"""

WEATHER_UPSERT_SQL = f"""WITH {CLEAN_WEATHER_SQL}, {_PARSED_CTE},
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fl_date, city_name ORDER BY requested_at DESC, request_id DESC) AS rn
         FROM parsed WHERE parsed) WHERE rn = 1)
SELECT fl_date, city_name, wspd, visibility, weathertype,
       CASE WHEN regexp_matches(conditions, '^\\s*$') THEN NULL ELSE conditions END AS conditions, 'response' AS source FROM best
UNION ALL
SELECT fl_date, city_name, wspd, visibility, weathertype, conditions, 'weather' AS source FROM cw
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.fl_date = cw.fl_date AND b.city_name = cw.city_name)"""
