"""Weather and holiday enrichment of flight rows.

Both side inputs are dimensions keyed by date (holidays) or (date, city)
(weather).  They are cleaned and encoded once on the small side, then attached
with left equi-joins, so a flight row is never multiplied: the weather side has
one row per (date, city) after conflicting city-days are set aside, and the
holiday side is merged to one row per date before the join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.functions.encoders import (MODEL_CONDITIONS, PROFILE_CONDITIONS, condition_flags,
                                           sorted_token_set, wind_visibility_ratio)

WEATHER_KEY = ["fl_date", "city_name"]
WEATHER_VALUES = ["wspd", "visibility", "weathertype", "conditions"]
FEDERAL_HOLIDAY = "Federal holiday"


def blank_conditions_as_null(df: DataFrame) -> DataFrame:
    c = F.col("conditions")
    return df.withColumn("conditions", F.when(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(None)).otherwise(c))


def split_conflicts(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats; keys left with several different rows are conflicts.

    Returns (clean, conflicts): ``clean`` has one row per key whose rows all agree,
    ``conflicts`` every distinct row of the other keys.  One aggregation per key
    decides both: the smallest and largest value tuple of a key are equal exactly
    when all its rows agree (nulls compare equal).  Partial aggregation keeps a
    repeated key cheap.
    """
    key, values = list(key), list(values)
    tup = F.struct(*[F.col(v) for v in values])
    per_key = df.groupBy(*key).agg(F.min(tup).alias("_lo"), F.max(tup).alias("_hi"))
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.where(agree).select(*key, *[F.col(f"_lo.{v}").alias(v) for v in values])
    bad_keys = per_key.where(~agree).select(*key)
    conflicts = df.dropDuplicates().join(bad_keys, on=key, how="left_semi")
    return clean, conflicts


def clean_weather(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily city weather with blank conditions as null, one row per (date, city), and the conflicts."""
    prepared = blank_conditions_as_null(weather.select(*WEATHER_KEY, *WEATHER_VALUES))
    return split_conflicts(prepared, WEATHER_KEY, WEATHER_VALUES)


def weather_features(clean: DataFrame) -> DataFrame:
    """Ratio, sorted token set and multi-hot flags per clean city-day."""
    c = F.col("conditions")
    return clean.select(
        *WEATHER_KEY,
        wind_visibility_ratio(F.col("wspd"), F.col("visibility")).alias("wspd_visib"),
        sorted_token_set(c).alias("cond_tokens"),
        *condition_flags(c, PROFILE_CONDITIONS, "cond_"))


def encoded_weather(clean: DataFrame, tokens: Sequence[str] = MODEL_CONDITIONS) -> DataFrame:
    """Weather encoded for joining: measures, ratio and condition flags per (date, city)."""
    c = F.col("conditions")
    return clean.select(*WEATHER_KEY, "wspd", "visibility",
                        wind_visibility_ratio(F.col("wspd"), F.col("visibility")).alias("wspd_visib"),
                        *condition_flags(c, tokens, "cond_"))


def join_weather(flights: DataFrame, clean: DataFrame, tokens: Sequence[str] = MODEL_CONDITIONS,
                 sides: Sequence[str] = ("origin", "dest")) -> DataFrame:
    """Attach the weather of the flight day at each side's city.

    Adds ``{side}_wspd``, ``{side}_visibility``, ``{side}_wspd_visib`` and
    ``{side}_cond_*`` flags.  No match gives null measures and zero flags.
    """
    enc = encoded_weather(clean, tokens)
    flag_cols = [c for c in enc.columns if c.startswith("cond_")]
    out = flights
    for side in sides:
        renamed = enc.select(F.col("fl_date").alias(f"_{side}_day"), F.col("city_name").alias(f"_{side}_city"),
                             *[F.col(c).alias(f"{side}_{c}") for c in enc.columns if c not in WEATHER_KEY])
        cond = (F.col("fl_date") == F.col(f"_{side}_day")) & (F.col(f"{side}_city_name") == F.col(f"_{side}_city"))
        out = out.join(renamed, cond, "left").drop(f"_{side}_day", f"_{side}_city")
        out = out.withColumns({f"{side}_{c}": F.coalesce(F.col(f"{side}_{c}"), F.lit(0)) for c in flag_cols})
    return out


def holiday_calendar(holidays: DataFrame, federal: str = FEDERAL_HOLIDAY) -> DataFrame:
    """One row per date: federal-holiday flag and the sorted distinct types of that date."""
    t = F.col("type")
    return (holidays.where(F.col("holiday_date").isNotNull())
            .groupBy("holiday_date")
            .agg(F.max((t == F.lit(federal)).cast("int")).alias("_federal"),
                 F.array_sort(F.collect_set(t)).alias("_types")))


def join_holidays(flights: DataFrame, holidays: DataFrame, date_col: str = "fl_date") -> DataFrame:
    """Attach ``type_federal_holiday`` (0/1) and ``holiday_types`` (sorted array, empty when none)."""
    cal = holiday_calendar(holidays)
    out = flights.join(cal, F.col(date_col) == F.col("holiday_date"), "left").drop("holiday_date")
    return (out.withColumn("type_federal_holiday", F.coalesce(F.col("_federal"), F.lit(0)))
            .withColumn("holiday_types", F.coalesce(F.col("_types"), F.array().cast("array<string>")))
            .drop("_federal", "_types"))
