"""Declared schemas of the input tables and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_T = {"date": DateType(), "string": StringType(), "bigint": LongType(), "int": IntegerType(),
      "double": DoubleType(), "timestamp": TimestampType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


FLIGHTS = _schema(
    "fl_date date, mkt_unique_carrier string, branded_code_share string, mkt_carrier string,"
    "mkt_carrier_fl_num bigint, op_unique_carrier string, tail_num string, op_carrier_fl_num bigint,"
    "origin_airport_id bigint, origin string, origin_city_name string, dest_airport_id bigint,"
    "dest string, dest_city_name string, crs_dep_time int, dep_time int, dep_delay double,"
    "taxi_out double, wheels_off int, wheels_on int, taxi_in double, crs_arr_time int, arr_time int,"
    "arr_delay double, cancelled int, cancellation_code string, diverted int, dup string,"
    "crs_elapsed_time double, actual_elapsed_time double, air_time double, flights double,"
    "distance double, carrier_delay double, weather_delay double, nas_delay double,"
    "security_delay double, late_aircraft_delay double, first_dep_time int, total_add_gtime double,"
    "longest_add_gtime double, no_name string")

FLIGHTS_TEST = _schema(
    "fl_date date, mkt_unique_carrier string, branded_code_share string, mkt_carrier string,"
    "mkt_carrier_fl_num bigint, op_unique_carrier string, tail_num string, op_carrier_fl_num bigint,"
    "origin_airport_id bigint, origin string, origin_city_name string, dest_airport_id bigint,"
    "dest string, dest_city_name string, crs_dep_time int, crs_arr_time int, dup string,"
    "crs_elapsed_time double, flights double, distance double")

WEATHER = _schema(
    "fl_date date, city_name string, wspd double, visibility double, weathertype string, conditions string")

WEATHER_RESPONSES = _schema(
    "request_id bigint, city_name string, fl_date date, requested_at timestamp, payload string")

HOLIDAYS = _schema("holiday_date date, type string, holiday_name string")

PASSENGERS = _schema(
    "departures_scheduled double, departures_performed double, payload double, seats double,"
    "passengers double, freight double, mail double, distance double, ramp_to_ramp double,"
    "air_time double, unique_carrier string, airline_id bigint, unique_carrier_name string,"
    "region string, carrier string, carrier_name string, carrier_group bigint,"
    "carrier_group_new bigint, origin_airport_id bigint, origin_city_market_id bigint,"
    "origin string, origin_city_name string, origin_country string, origin_country_name string,"
    "dest_airport_id bigint, dest_city_market_id bigint, dest string, dest_city_name string,"
    "dest_country string, dest_country_name string, aircraft_group bigint, aircraft_type bigint,"
    "aircraft_config bigint, month bigint, year bigint, distance_group bigint, class string")

FUEL = _schema(
    "month bigint, airline_id bigint, unique_carrier string, carrier string, carrier_name string,"
    "carrier_group_new bigint, sdomt_gallons double, satl_gallons double, spac_gallons double,"
    "slat_gallons double, sint_gallons double, ts_gallons double, tdomt_gallons double,"
    "tint_gallons double, total_gallons double, sdomt_cost double, satl_cost double,"
    "spac_cost double, slat_cost double, sint_cost double, ts_cost double, tdomt_cost double,"
    "tint_cost double, total_cost double, year bigint")

TABLE_SCHEMAS = {
    "flights": FLIGHTS,
    "flights_test": FLIGHTS_TEST,
    "weather": WEATHER,
    "weather_responses": WEATHER_RESPONSES,
    "holidays": HOLIDAYS,
    "passengers": PASSENGERS,
    "fuel_comsumption": FUEL,
}

# Columns that identify a flight in per-row feature outputs.
ID_COLUMNS = ["fl_date", "mkt_unique_carrier", "mkt_carrier_fl_num", "origin_airport_id",
              "dest_airport_id", "crs_dep_time", "tail_num"]

# Columns known before departure that models use by default, plus the label.
DEFAULT_MODEL_COLUMNS = ["fl_date", "mkt_carrier_fl_num", "origin_airport_id", "dest_airport_id",
                         "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance", "arr_delay"]

# Column order of the staged flight extract (39 columns).
EXTRACT_COLUMNS = [
    "fl_date", "mkt_carrier", "mkt_carrier_fl_num", "tail_num", "op_carrier_fl_num",
    "origin_airport_id", "origin", "origin_city_name", "dest_airport_id", "dest", "dest_city_name",
    "crs_dep_time", "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
    "crs_arr_time", "arr_time", "arr_delay", "cancelled", "cancellation_code", "diverted", "dup",
    "crs_elapsed_time", "actual_elapsed_time", "air_time", "flights", "distance", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay", "first_dep_time",
    "total_add_gtime", "longest_add_gtime", "no_name"]

# Numeric flight columns profiled for correlation.
CORR_COLUMNS = ["dep_delay", "arr_delay", "taxi_out", "taxi_in", "crs_elapsed_time", "air_time",
                "distance", "crs_dep_time", "crs_arr_time"]
