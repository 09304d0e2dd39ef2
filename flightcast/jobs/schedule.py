"""What is known about a flight a week ahead: its aircraft's previous leg, usual delays, usual weather, and its route's load.

The audit of reported times belongs here too, because it tells which past flights such figures can rest on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcast.config import work_dir
from flightcast.jobs.weather import CITY_DATES_SQL as _CITY_DATES_SQL, CLEAN_WEATHER_SQL, ID_SQL
from flightcast.operators.enrich import clean_weather
from flightcast.schemas import ID_COLUMNS
from flightcast.sources import weather_service
from flightcast.sources.ingest import collapse_repeats, is_clock, write_table
from flightcast.sources.tables import read_table

# A delay level is trusted from this many past flights on.
LEAST_FLIGHTS = 30
RISK_LEVELS = {"flight": ["mkt_unique_carrier", "mkt_carrier_fl_num", "origin_airport_id", "dest_airport_id"],
               "route": ["origin_airport_id", "dest_airport_id"], "origin": ["origin_airport_id"]}
REPORTED_CONDITIONS = {"overcast": "Overcast", "partially_cloudy": "Partially cloudy", "rain": "Rain", "snow": "Snow"}

_MINUTES_SQL = "CASE WHEN {c} = 2400 OR {c} >= 0 AND {c} // 100 <= 23 AND {c} % 100 <= 59 THEN {c} // 100 * 60 + {c} % 100 END"
_ALL_FLIGHTS_SQL = """(SELECT fl_date, mkt_unique_carrier, mkt_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
    tail_num, crs_arr_time, arr_delay FROM flights UNION ALL SELECT fl_date, mkt_unique_carrier, mkt_carrier_fl_num,
    origin_airport_id, dest_airport_id, crs_dep_time, tail_num, crs_arr_time, NULL FROM flights_test)"""


def clock_minutes(column: str) -> Column:
    """Minutes since midnight of an hhmm value, null where it is no clock time."""
    c = F.col(column)
    return F.when(is_clock(c), F.floor(c / 100) * 60 + c % 100).cast("int")


def _past_and_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights").unionByName(read_table(spark, folder, "flights_test"), allowMissingColumns=True)


def audit_flight_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many flights report delays, clock times, durations and causes that contradict each other.

    The failing flights are written with the rules that they break.
    """
    flights = read_table(spark, folder, "flights")
    col = F.col

    def clock_gap(delay: str, actual: str, planned: str) -> Column:
        gap = col(delay) - (clock_minutes(actual) - clock_minutes(planned))
        return gap - F.round(gap / 1440) * 1440

    causes = sum((F.coalesce(f"{c}_delay", F.lit(0.0)) for c in ("carrier", "weather", "nas", "security", "late_aircraft")),
                 F.lit(0.0))
    # Minutes by which a flight misses each rule, null where the rule does not apply.
    gaps = {
        "elapsed": col("actual_elapsed_time") - col("taxi_out") - col("air_time") - col("taxi_in"),
        "growth": col("arr_delay") - col("dep_delay") - col("actual_elapsed_time") + col("crs_elapsed_time"),
        "departure": clock_gap("dep_delay", "dep_time", "crs_dep_time"),
        "arrival": clock_gap("arr_delay", "arr_time", "crs_arr_time"),
        "causes": F.when(col("arr_delay") >= 15, causes - col("arr_delay")),
        "not_flown": F.when((col("cancelled") == 1) | (col("diverted") == 1), col("arr_delay").isNotNull().cast("double")),
    }
    failed = {rule: F.abs(gap) > 0.5 for rule, gap in gaps.items()}
    broken = F.filter(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in failed.items()]), lambda rule: rule.isNotNull())
    write_table(flights.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0),
                os.path.join(work_dir(spark, "audit_flight_times"), "contradictory"))
    counts = flights.agg(F.array(*[F.struct(F.lit(rule).alias("rule"), F.count(gap).alias("n_checked"),
                                            F.count_if(failed[rule]).alias("n_failed")) for rule, gap in gaps.items()]).alias("rules"))
    return counts.select(F.inline("rules"))


def _clock_gap_sql(delay: str, actual: str, planned: str) -> str:
    gap = f"{delay} - ({_MINUTES_SQL.format(c=actual)}) + ({_MINUTES_SQL.format(c=planned)})"
    return f"abs((({gap}) % 1440 + 2160) % 1440 - 720)"


AUDIT_FLIGHT_TIMES_SQL = f"""
WITH gaps AS (SELECT unnest(['elapsed', 'growth', 'departure', 'arrival', 'causes', 'not_flown']) AS rule, unnest([
    abs(actual_elapsed_time - (taxi_out + air_time + taxi_in)),
    abs(arr_delay - dep_delay - (actual_elapsed_time - crs_elapsed_time)),
    {_clock_gap_sql("dep_delay", "dep_time", "crs_dep_time")},
    {_clock_gap_sql("arr_delay", "arr_time", "crs_arr_time")},
    CASE WHEN arr_delay >= 15 THEN abs(arr_delay - coalesce(carrier_delay, 0) - coalesce(weather_delay, 0)
      - coalesce(nas_delay, 0) - coalesce(security_delay, 0) - coalesce(late_aircraft_delay, 0)) END,
    CASE WHEN cancelled = 1 OR diverted = 1 THEN CASE WHEN arr_delay IS NULL THEN 0 ELSE 1 END END]) AS gap FROM flights)
SELECT rule, count(gap) AS n_checked, count(*) FILTER (WHERE gap > 0.5) AS n_failed FROM gaps GROUP BY rule
"""


def aircraft_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: planned minutes since its aircraft's latest arrival there that day, and that leg's arrival delay.

    A leg counts for a departure from its planned arrival on, and only after its own departure; clocks are local, so
    the latter can be the later one.  Legs and departures lie on one time line for each aircraft, day and airport, and
    a running maximum carries the latest arrival to the departures: no pairs of flights are formed.
    """
    flights = _past_and_scheduled(spark, folder).select(
        *ID_COLUMNS, "arr_delay", clock_minutes("crs_dep_time").alias("dep"), clock_minutes("crs_arr_time").alias("arr"))
    known = F.coalesce(F.col("tail_num").rlike(r"\S") & F.col("fl_date").isNotNull() & F.col("dep").isNotNull(), F.lit(False))
    place = ["fl_date", "tail_num", "airport"]
    legs = flights.where(known & F.col("arr").isNotNull() & F.col("dest_airport_id").isNotNull()).groupBy(
        "fl_date", "tail_num", F.col("dest_airport_id").alias("airport"), "arr",
        F.greatest("arr", F.col("dep") + 1).alias("minute")).agg(F.sum("arr_delay").alias("delay"), F.count("arr_delay").alias("n"))
    # Legs with one planned arrival may count from different minutes on; each carries the sums of those before it.
    so_far = Window.partitionBy(*place, "arr").orderBy("minute")
    legs = legs.select(*place, "minute", F.struct("arr", "minute", F.sum("delay").over(so_far).alias("delay"),
                                                  F.sum("n").over(so_far).alias("n")).alias("leg"))
    departs = known & F.col("origin_airport_id").isNotNull()
    departures = flights.where(departs).select("fl_date", "tail_num", F.col("origin_airport_id").alias("airport"),
                                               F.col("dep").alias("minute"), F.struct(*ID_COLUMNS).alias("flight"))
    line = Window.partitionBy(*place).orderBy("minute").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    linked = departures.unionByName(legs, allowMissingColumns=True).withColumn("latest", F.max("leg").over(line))
    linked = linked.where(F.col("flight").isNotNull()).select(
        "flight.*", (F.col("minute") - F.col("latest.arr")).alias("turn_minutes"),
        F.try_divide("latest.delay", "latest.n").alias("inbound_arr_delay"))
    return linked.unionByName(flights.where(~departs).select(*ID_COLUMNS), allowMissingColumns=True)


AIRCRAFT_TURNAROUND_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS row_id, {_MINUTES_SQL.format(c="crs_dep_time")} AS dep,
    {_MINUTES_SQL.format(c="crs_arr_time")} AS arr FROM {_ALL_FLIGHTS_SQL}),
met AS (SELECT f.row_id, l.arr, l.arr_delay, max(l.arr) OVER (PARTITION BY f.row_id) AS latest FROM f JOIN f l
  ON l.fl_date = f.fl_date AND l.tail_num = f.tail_num AND l.dest_airport_id = f.origin_airport_id
  AND l.arr <= f.dep AND l.dep < f.dep WHERE regexp_matches(f.tail_num, '\\S')),
inbound AS (SELECT row_id, latest, avg(arr_delay) AS delay FROM met WHERE arr = latest GROUP BY ALL)
SELECT {ID_SQL}, (f.dep - latest)::INTEGER AS turn_minutes, delay AS inbound_arr_delay FROM f LEFT JOIN inbound USING (row_id)
"""


def expected_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight day and city: the weather of the same fortnight in all earlier years, which is known ahead.

    Every weather day is summed up under the calendar days that it can stand for, so a flight day reads one row for
    each earlier year.
    """
    pairs = weather_service.city_dates(read_table(spark, folder, "flights"), read_table(spark, folder, "flights_test"))
    weather, _ = clean_weather(read_table(spark, folder, "weather"))
    near = F.explode(F.sequence(F.date_sub("fl_date", 7), F.date_add("fl_date", 7)))
    days = weather.where(F.col("fl_date").isNotNull()).select("city_name", "wspd", "visibility", "conditions", near.alias("near"))
    # Where a year has no 29 February, the 28th stands for it.
    calendar_day = F.date_format("near", "MMdd")
    stands_for = F.when((calendar_day == "0228") & (F.month(F.date_add("near", 1)) == 3), F.array(F.lit("0228"), F.lit("0229")))
    days = days.withColumns({"year": F.year("near"), "day": F.explode(F.coalesce(stands_for, F.array(calendar_day)))})
    shares = {name: F.count_if(F.array_contains(F.split("conditions", ", "), token)) for name, token in REPORTED_CONDITIONS.items()}
    sums = days.groupBy("city_name", "day", "year").agg(
        F.count("*").alias("days"), F.sum("wspd").alias("wspd"), F.count("wspd").alias("n_wspd"),
        F.sum("visibility").alias("visibility"), F.count("visibility").alias("n_visibility"),
        F.count("conditions").alias("n_conditions"), *[n.alias(name) for name, n in shares.items()])
    asked = pairs.select("fl_date", F.col("city_name").alias("city"), F.date_format("fl_date", "MMdd").alias("asked_day"))
    met = asked.join(sums, (F.col("city") == F.col("city_name")) & (F.col("asked_day") == F.col("day"))
                     & (F.col("year") < F.year("fl_date")), "left")
    return met.groupBy("fl_date", F.col("city").alias("city_name")).agg(
        F.coalesce(F.sum("days"), F.lit(0)).alias("n_days"),
        *[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(f"mean_{c}") for c in ("wspd", "visibility")],
        *[F.try_divide(F.sum(name), F.sum("n_conditions")).alias(f"{name}_share") for name in shares])


EXPECTED_WEATHER_SQL = f"""
WITH {CLEAN_WEATHER_SQL}, pairs AS ({_CITY_DATES_SQL}),
years AS (SELECT fl_date, unnest(range(1900, year(fl_date))) AS y FROM (SELECT DISTINCT fl_date FROM pairs)),
same_days AS (SELECT fl_date, CASE WHEN month(fl_date) = 2 AND day(fl_date) = 29 THEN make_date(y, 3, 1) - 1
                ELSE make_date(y, month(fl_date), day(fl_date)) END::DATE AS same_day FROM years),
near AS (SELECT fl_date, (same_day + unnest(range(-7, 8))::INTEGER)::DATE AS d FROM same_days),
met AS (SELECT near.fl_date, cw.city_name, cw.wspd, cw.visibility, string_split(cw.conditions, ', ') AS c FROM near JOIN cw ON cw.fl_date = near.d)
SELECT p.fl_date, p.city_name, count(m.city_name) AS n_days, avg(wspd) AS mean_wspd, avg(visibility) AS mean_visibility,
  {", ".join(f"avg(list_contains(c, '{token}')::INTEGER) AS {name}_share" for name, token in REPORTED_CONDITIONS.items())}
FROM pairs p LEFT JOIN met m ON m.fl_date = p.fl_date AND m.city_name = p.city_name GROUP BY ALL
"""


def route_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: seats and passengers on its route in the same month a year earlier, over all carriers."""
    segments = collapse_repeats(read_table(spark, folder, "passengers"))
    route = ["origin_airport_id", "dest_airport_id", "year", "month"]
    loads = segments.groupBy(*route).agg(F.sum("seats").alias("seats_year_ago"), F.sum("passengers").alias("passengers_year_ago"))
    flights = _past_and_scheduled(spark, folder).select(
        *ID_COLUMNS, (F.year("fl_date") - 1).cast("bigint").alias("year"), F.month("fl_date").cast("bigint").alias("month"))
    return flights.join(loads, route, "left").select(
        *ID_COLUMNS, "seats_year_ago", "passengers_year_ago",
        F.try_divide("passengers_year_ago", "seats_year_ago").alias("load_factor_year_ago"))


ROUTE_LOAD_HISTORY_SQL = f"""
WITH loads AS (SELECT origin_airport_id AS o, dest_airport_id AS d, year, month, sum(seats) AS seats, sum(passengers) AS travellers
  FROM (SELECT DISTINCT * FROM passengers) GROUP BY ALL)
SELECT {ID_SQL}, seats AS seats_year_ago, travellers AS passengers_year_ago, travellers / nullif(seats, 0) AS load_factor_year_ago
FROM {_ALL_FLIGHTS_SQL} f LEFT JOIN loads ON o = f.origin_airport_id AND d = f.dest_airport_id
  AND loads.year = year(f.fl_date) - 1 AND loads.month = month(f.fl_date)
"""


def schedule_delay_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled flight: usual arrival delay and share of late arrivals of the most similar past flights.

    The same flight number comes first, then the route, then the origin airport, then all flights.  Past flights end a
    week before the schedule starts.  They are first counted by delay, so even the quantiles of all flights rest on
    one row for each flight number and delay.
    """
    schedule = read_table(spark, folder, "flights_test").select(*ID_COLUMNS)
    until = schedule.agg(F.date_sub(F.min("fl_date"), 7)).first()[0]
    past = read_table(spark, folder, "flights").where(F.col("arr_delay").isNotNull() & (F.col("fl_date") <= F.lit(until).cast("date")))
    past = past.groupBy(*RISK_LEVELS["flight"], "arr_delay").agg(F.count("*").alias("n"))

    def stats(level: str) -> Column:
        quantile = [F.percentile("arr_delay", p, F.col("n")) for p in (0.5, 0.9)]
        late = F.coalesce(F.sum(F.when(F.col("arr_delay") > 0, F.col("n"))), F.lit(0))
        return F.struct(F.lit(level).alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_past"),
                        quantile[0].alias("median_delay"), quantile[1].alias("p90_delay"),
                        F.try_divide(late, F.sum("n")).alias("late_share")).alias(f"by_{level}")

    rated = schedule
    for level, columns in RISK_LEVELS.items():
        rated = rated.join(past.groupBy(*columns).agg(stats(level)).where(F.col(f"by_{level}.n_past") >= LEAST_FLIGHTS), columns, "left")
    rated = rated.join(F.broadcast(past.agg(stats("all"))), how="left")  # one row
    return rated.select(*ID_COLUMNS, F.coalesce(*[f"by_{level}" for level in (*RISK_LEVELS, "all")]).alias("risk")).select(
        *ID_COLUMNS, "risk.*")


_RISK_SQL = ("count(*) AS n, quantile_cont(arr_delay, 0.5) AS median, quantile_cont(arr_delay, 0.9) AS p90, "
             "avg((arr_delay > 0)::INTEGER) AS late FROM past")
_RISK_VALUES = {"n_past": "n", "median_delay": "median", "p90_delay": "p90", "late_share": "late"}
SCHEDULE_DELAY_RISK_SQL = f"""
WITH past AS (SELECT * FROM flights WHERE arr_delay IS NOT NULL AND fl_date <= (SELECT min(fl_date) - 7 FROM flights_test)),
{", ".join(f"by_{level} AS (SELECT {', '.join(columns)}, {_RISK_SQL} GROUP BY ALL HAVING count(*) >= {LEAST_FLIGHTS})"
           for level, columns in RISK_LEVELS.items())},
everything AS (SELECT {_RISK_SQL})
SELECT {ID_SQL}, CASE WHEN by_flight.n > 0 THEN 'flight' WHEN by_route.n > 0 THEN 'route' WHEN by_origin.n > 0 THEN 'origin' ELSE 'all' END AS level,
  {", ".join(f"CASE WHEN by_flight.n > 0 THEN by_flight.{v} WHEN by_route.n > 0 THEN by_route.{v} WHEN by_origin.n > 0 THEN by_origin.{v} "
             f"ELSE everything.{v} END AS {name}" for name, v in _RISK_VALUES.items())}
FROM flights_test f CROSS JOIN everything
{" ".join(f"LEFT JOIN by_{level} ON " + " AND ".join(f"by_{level}.{c} = f.{c}" for c in columns)
          for level, columns in RISK_LEVELS.items())}
"""
