"""Profiling and reporting jobs over the flight history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.operators import profile
from flightcast.operators.cleaning import known_in_advance as columns_in_advance
from flightcast.operators.cleaning import unseen_values
from flightcast.schemas import CORR_COLUMNS, FLIGHTS, FLIGHTS_TEST, TABLE_SCHEMAS
from flightcast.sources.ingest import collapse_repeats, conflict_free, is_clock
from flightcast.sources.tables import read_table

DESCRIBED_COLUMNS = ["dep_delay", "arr_delay", "taxi_out", "taxi_in", "air_time"]


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def describe_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the delay and time columns."""
    return profile.describe(_flights(spark, folder), DESCRIBED_COLUMNS)


DESCRIBE_DELAYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c}) AS max FROM flights" for c in DESCRIBED_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share for every flights column."""
    return profile.null_profile(_flights(spark, folder))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM flights"
    for i, c in enumerate(TABLE_SCHEMAS["flights"].fieldNames()))

SHAPE_TABLES = ["flights", "flights_test", "weather", "weather_responses", "holidays", "passengers",
                "fuel_comsumption"]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of every input table."""
    return profile.table_shape({t: read_table(spark, folder, t) for t in SHAPE_TABLES})


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}" for t in SHAPE_TABLES)

HISTOGRAM_CAP = 300.0


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays below the cap counted in ten-minute bins."""
    return profile.histogram(_flights(spark, folder), "arr_delay", 10.0, below=HISTOGRAM_CAP)


DELAY_HISTOGRAM_SQL = """
SELECT CAST(10 * floor(arr_delay / 10) AS DOUBLE) AS bin_start, count(*) AS n_flights
FROM flights WHERE arr_delay < 300 GROUP BY 1
"""


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric flight columns, pairwise complete."""
    return profile.corr_matrix(_flights(spark, folder), CORR_COLUMNS)


CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
    + ("1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))")
    + " END AS r FROM flights" for a in CORR_COLUMNS for b in CORR_COLUMNS)


def target_corr_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric flight columns ranked by absolute correlation with the arrival delay."""
    return profile.target_corr_rank(_flights(spark, folder), CORR_COLUMNS, "arr_delay")


TARGET_CORR_RANK_SQL = ("WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_name, CASE WHEN regr_count(arr_delay, {a}) >= 2 AND regr_sxx(arr_delay, {a}) > 0 "
    f"AND regr_syy(arr_delay, {a}) > 0 THEN "
    + ("1.0" if a == "arr_delay" else f"regr_sxy(arr_delay, {a}) / sqrt(regr_sxx(arr_delay, {a}) * regr_syy(arr_delay, {a}))")
    + " END AS r FROM flights" for a in CORR_COLUMNS)
    + ") SELECT column_name, r, abs(r) AS abs_r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c")


def normality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Skewness, excess kurtosis and the Jarque-Bera statistic of the arrival delays."""
    return profile.normality(_flights(spark, folder), "arr_delay")


NORMALITY_CHECK_SQL = """
WITH m AS (SELECT count(arr_delay) AS n, avg(arr_delay) AS mean FROM flights),
c AS (SELECT n, mean, avg(power(arr_delay - mean, 2)) AS m2, avg(power(arr_delay - mean, 3)) AS m3,
             avg(power(arr_delay - mean, 4)) AS m4 FROM flights, m WHERE arr_delay IS NOT NULL GROUP BY n, mean)
SELECT m.n, CASE WHEN m.n > 0 THEN m.mean END AS mean,
       CASE WHEN m.n >= 2 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m.n >= 2 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis,
       CASE WHEN m.n >= 2 AND m2 > 0 THEN m.n / 6.0 * (power(m3 / power(m2, 1.5), 2) + power(m4 / (m2 * m2) - 3, 2) / 4) END AS jarque_bera
FROM m LEFT JOIN c ON true
"""


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile arrival delay per origin airport."""
    return profile.grouped_quantiles(_flights(spark, folder), "origin_airport_id", "arr_delay",
                                     [0.5, 0.9], ["median_arr_delay", "p90_arr_delay"])


def distinct_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored weather condition values with their row counts."""
    w = read_table(spark, folder, "weather")
    return profile.value_counts(w, "conditions")


DISTINCT_CONDITIONS_SQL = "SELECT conditions, count(*) AS n_rows FROM weather WHERE conditions IS NOT NULL GROUP BY 1"


def airport_daily_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport and day: flights, cancellations, diversions, mean delays and taxi-out."""
    f = _flights(spark, folder)
    return (f.where(F.col("origin_airport_id").isNotNull())
            .groupBy("origin_airport_id", "fl_date")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
                 F.count_if(F.col("diverted") == 1).alias("n_diverted"),
                 F.avg("dep_delay").alias("mean_dep_delay"), F.avg("arr_delay").alias("mean_arr_delay"),
                 F.avg("taxi_out").alias("mean_taxi_out")))


AIRPORT_DAILY_DELAY_STATS_SQL = """
SELECT origin_airport_id, fl_date, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE diverted = 1) AS n_diverted, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay, avg(taxi_out) AS mean_taxi_out
FROM flights WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""


def carrier_monthly_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly punctuality per marketing carrier."""
    f = _flights(spark, folder)
    d = F.col("arr_delay")
    with_delay = F.count(d)
    return (f.groupBy("mkt_unique_carrier", F.year("fl_date").alias("year"), F.month("fl_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 (F.count_if(F.col("cancelled") == 1) / F.count(F.lit(1))).alias("cancelled_share"),
                 F.avg(d).alias("mean_arr_delay"),
                 F.try_divide(F.count_if(d > 0).cast("double"), with_delay).alias("late_share"),
                 F.try_divide(F.count_if(d >= 15).cast("double"), with_delay).alias("late15_share")))


CARRIER_MONTHLY_DELAYS_SQL = """
SELECT mkt_unique_carrier, CAST(year(fl_date) AS INTEGER) AS year, CAST(month(fl_date) AS INTEGER) AS month,
       count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_share,
       avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (WHERE arr_delay > 0) / nullif(count(arr_delay), 0) AS late_share,
       count(*) FILTER (WHERE arr_delay >= 15) / nullif(count(arr_delay), 0) AS late15_share
FROM flights GROUP BY 1, 2, 3
"""


CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]


def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's monthly delay minutes by reported cause, with the cause's share."""
    f = read_table(spark, folder, "flights")
    month = ["mkt_unique_carrier", F.year("fl_date").alias("year"), F.month("fl_date").alias("month")]
    sums = f.groupBy(*month).agg(*[a for c in CAUSES for a in (
        F.count_if(F.col(f"{c}_delay") > 0).alias(f"n_{c}"), F.coalesce(F.sum(f"{c}_delay"), F.lit(0.0)).alias(c))])
    total = reduce(Column.__add__, [F.col(c) for c in CAUSES])
    causes = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"n_{c}").alias("n_flights"), F.col(c).alias("minutes"),
                                F.when(total != 0, F.col(c) / total).alias("minutes_share")) for c in CAUSES])
    return sums.select("mkt_unique_carrier", "year", "month", F.explode(causes).alias("cause")).select(
        "mkt_unique_carrier", "year", "month", "cause.*")


DELAY_CAUSES_SQL = """
WITH minutes AS (SELECT mkt_unique_carrier, year(fl_date)::INTEGER AS year, month(fl_date)::INTEGER AS month,
  unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
  unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS m FROM flights),
sums AS (SELECT mkt_unique_carrier, year, month, cause, count(*) FILTER (WHERE m > 0) AS n_flights,
           coalesce(sum(m), 0) AS minutes FROM minutes GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY mkt_unique_carrier, year, month), 0) AS minutes_share FROM sums
"""


def hourly_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and taxi-out time per airport and hour of day, and whether they rise together from day to day.

    Two aggregates: first per day, so that a busy day weighs as much as a quiet one, then over the days.
    """
    f = read_table(spark, folder, "flights").where((F.col("cancelled") == 0) & is_clock(F.col("crs_dep_time")))
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int").alias("dep_hour")
    daily = f.groupBy("origin_airport_id", "fl_date", hour).agg(F.count("*").cast("double").alias("departures"),
                                                                F.avg("taxi_out").alias("taxi"))
    busy = F.when(F.col("taxi").isNotNull(), F.col("departures"))
    varied = (F.min(busy) < F.max(busy)) & (F.min("taxi") < F.max("taxi"))
    return daily.groupBy("origin_airport_id", "dep_hour").agg(
        F.count("*").alias("n_days"), F.avg("departures").alias("mean_departures"), F.avg("taxi").alias("mean_taxi_out"),
        F.when(varied, F.try_divide(F.covar_pop(busy, "taxi"), F.stddev_pop(busy) * F.stddev_pop("taxi"))).alias("r_traffic_taxi"))


HOURLY_CONGESTION_SQL = """
WITH daily AS (SELECT origin_airport_id, fl_date, (crs_dep_time // 100 % 24)::INTEGER AS dep_hour, count(*) AS n,
    avg(taxi_out) AS taxi FROM flights
  WHERE cancelled = 0 AND (crs_dep_time = 2400 OR crs_dep_time >= 0 AND crs_dep_time // 100 <= 23 AND crs_dep_time % 100 <= 59)
  GROUP BY ALL)
SELECT origin_airport_id, dep_hour, count(*) AS n_days, avg(n) AS mean_departures, avg(taxi) AS mean_taxi_out,
  CASE WHEN count(DISTINCT n) FILTER (WHERE taxi IS NOT NULL) > 1 AND count(DISTINCT taxi) > 1
       THEN corr(taxi, n) FILTER (WHERE taxi IS NOT NULL) END AS r_traffic_taxi
FROM daily GROUP BY ALL
"""

# Columns known before departure that models do not use: texts, codes and constants beside a number with the same content.
NOT_MODEL_INPUTS = ["mkt_unique_carrier", "branded_code_share", "mkt_carrier", "op_unique_carrier", "tail_num",
                    "op_carrier_fl_num", "origin", "origin_city_name", "dest", "dest_city_name", "dup", "flights"]


def known_in_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns the schedule shares with history, which of them models use, and values that history never saw."""
    history, schedule = read_table(spark, folder, "flights"), read_table(spark, folder, "flights_test")
    shared = columns_in_advance(history, schedule, label=None)
    inputs = columns_in_advance(history, schedule, NOT_MODEL_INPUTS, label=None)
    names = list(dict.fromkeys([*history.columns, *schedule.columns]))
    table = spark.createDataFrame([(c, c in history.columns, c in schedule.columns, c in shared, c in inputs) for c in names],
                                  "column_name string, in_flights boolean, in_schedule boolean, known_in_advance boolean, "
                                  "model_input boolean")
    found = unseen_values(history, schedule, shared)
    counts = [F.when(F.col("known_in_advance"), F.coalesce(c, F.lit(0))).alias(name)
              for c, name in (("n_nulls", "n_schedule_nulls"), ("n_unseen", "n_unseen"))]
    return table.join(found, "column_name", "left").select(*table.columns, *counts)


_SHARED = FLIGHTS_TEST.fieldNames()
_COLUMN_SQL = """SELECT '{c}' AS column_name, true AS in_flights, true AS in_schedule, true AS known_in_advance, {used} AS model_input,
  count(*) FILTER (WHERE {c} IS NULL) AS n_schedule_nulls,
  count(*) FILTER (WHERE {c} NOT IN (SELECT {c} FROM flights WHERE {c} IS NOT NULL)) AS n_unseen FROM flights_test"""
KNOWN_IN_ADVANCE_SQL = " UNION ALL ".join(
    [_COLUMN_SQL.format(c=c, used=c not in NOT_MODEL_INPUTS) for c in _SHARED]
    + [f"SELECT '{c}', true, false, false, false, NULL, NULL" for c in FLIGHTS.fieldNames() if c not in _SHARED])


def fuel_per_passenger_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's monthly fuel against the passenger miles it flew, beside its arrival delays."""
    key = ["airline_id", "year", "month"]
    fuel, _ = conflict_free(read_table(spark, folder, "fuel_comsumption"), key)
    flown = collapse_repeats(read_table(spark, folder, "passengers")).groupBy(*key).agg(
        F.sum("passengers").alias("passengers"), F.sum(F.col("passengers") * F.col("distance")).alias("passenger_miles"))
    delays = read_table(spark, folder, "flights").groupBy(
        F.col("op_unique_carrier").alias("unique_carrier"), F.year("fl_date").cast("bigint").alias("year"),
        F.month("fl_date").cast("bigint").alias("month")).agg(F.count("*").alias("n_flights"), F.avg("arr_delay").alias("mean_arr_delay"))
    joined = fuel.join(flown, key, "left").join(delays, ["unique_carrier", "year", "month"], "left")
    return joined.na.fill(0, ["passengers", "passenger_miles", "n_flights"]).select(
        *key, "unique_carrier", "total_gallons", "passengers", "passenger_miles",
        F.when(F.col("passenger_miles") != 0, 1000 * F.col("total_gallons") / F.col("passenger_miles")).alias("gallons_per_1000_miles"),
        "n_flights", "mean_arr_delay")


FUEL_PER_PASSENGER_MILE_SQL = """
WITH fuel AS (SELECT DISTINCT * FROM fuel_comsumption),
clean AS (SELECT * FROM fuel QUALIFY count(*) OVER (PARTITION BY airline_id, year, month) = 1),
flown AS (SELECT airline_id, year, month, sum(passengers) AS p, sum(passengers * distance) AS miles
          FROM (SELECT DISTINCT * FROM passengers) GROUP BY ALL),
delays AS (SELECT op_unique_carrier AS c, year(fl_date) AS y, month(fl_date) AS m, count(*) AS n, avg(arr_delay) AS late
           FROM flights GROUP BY ALL)
SELECT airline_id, year, month, unique_carrier, total_gallons, coalesce(p, 0) AS passengers,
  coalesce(miles, 0) AS passenger_miles, 1000 * total_gallons / nullif(miles, 0) AS gallons_per_1000_miles,
  coalesce(n, 0) AS n_flights, late AS mean_arr_delay
FROM clean LEFT JOIN flown USING (airline_id, year, month) LEFT JOIN delays ON c = unique_carrier AND y = year AND m = month
"""
