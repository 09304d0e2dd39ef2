"""The flight feature table: history, calendar, weather, holiday and interaction features per flight.

One lazy plan turns raw flights into model rows.  History features are grouped
by key, so the whole table costs four daily aggregates, four window passes and
four joins for the history, two joins for weather and one for holidays, no
matter how many features each key carries.  Every join is a left join on a key
that is unique on the right side, so the row count never changes.

Every flight also carries ``split_u``, a seeded hash of all its raw columns in
[0, 1): splits and folds derived from it are reproducible whatever the
partitioning, and repeated rows land on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.config import stored_by_day
from flightcast.functions.dates import date_ordinal, month_flags
from flightcast.functions.interactions import hashed_interaction_columns, interaction_columns
from flightcast.operators.enrich import clean_weather, join_holidays, join_weather
from flightcast.operators.history import RollingSpec, attach_histories
from flightcast.operators.sampling import uniform_hash

WEATHER_FEATURES = [f"{s}_{c}" for s in ("origin", "dest") for c in
                    ("wspd", "visibility", "wspd_visib", "cond_overcast", "cond_partially_cloudy",
                     "cond_rain", "cond_snow")]
MONTH_FEATURES = [f"month_{m}" for m in range(1, 13)]
INTERACTION_FEATURES = ["orig_air_x_date", "dest_air_x_date", "fl_num_x_date", "fl_num_x_orig_air",
                        "fl_num_x_dest_air"]
HASHED_FEATURES = ["tail_x_date", "tail_x_dest_air", "tail_x_orig_air", "taxi_out_7d_x_tail",
                   "taxi_in_7d_x_tail"]
BASE_FEATURES = ["fl_date_ordinal", "crs_elapsed_time", "distance", "air_time"]
LABEL = "arr_delay"
SPLIT_SEED = 17


def history_plan(days: int, shift: int, taxi: bool = True, traffic: bool = True, dep_delay: bool = True,
                 dep_delay_tail: bool = True, arr_delay: bool = True) -> list[tuple[str, list[RollingSpec]]]:
    """History features grouped by key; names follow ``{measure}_{days}d_by_{key}``."""
    def spec(measure, key_name, agg="mean", prefix=None):
        return RollingSpec(measure, f"{prefix or measure}_{days}d_by_{key_name}", days, shift, agg)

    by_key: dict[str, list[RollingSpec]] = {"origin_airport_id": [], "dest_airport_id": [],
                                             "mkt_carrier_fl_num": [], "tail_num": []}
    if taxi:
        by_key["origin_airport_id"].append(spec("taxi_out", "origin"))
        by_key["dest_airport_id"].append(spec("taxi_in", "dest"))
        by_key["mkt_carrier_fl_num"] += [spec("taxi_out", "fl_num"), spec("taxi_in", "fl_num")]
    if traffic:
        by_key["origin_airport_id"].append(spec("mkt_carrier", "origin", "count", "flights"))
        by_key["dest_airport_id"].append(spec("mkt_carrier", "dest", "count", "flights"))
    if dep_delay:
        by_key["origin_airport_id"].append(spec("dep_delay", "origin"))
    if dep_delay_tail:
        by_key["tail_num"].append(spec("dep_delay", "tail"))
    if arr_delay:
        by_key["origin_airport_id"].append(spec("arr_delay", "origin"))
        by_key["dest_airport_id"].append(spec("arr_delay", "dest"))
        by_key["tail_num"].append(spec("arr_delay", "tail"))
        by_key["mkt_carrier_fl_num"].append(spec("arr_delay", "fl_num"))
    return [(k, v) for k, v in by_key.items() if v]


def history_names(plan) -> list[str]:
    return [s.name for _, specs in plan for s in specs]


@dataclass(frozen=True)
class FeatureSet:
    """Which feature groups a model uses."""

    days: int = 7
    shift: int = 7
    history: dict | None = None
    months: bool = True
    weather: bool = True
    holiday: bool = True
    interactions: Sequence[str] = tuple(INTERACTION_FEATURES)
    hashed: bool = True
    base: Sequence[str] = tuple(BASE_FEATURES)

    def plan(self):
        return history_plan(self.days, self.shift, **(self.history or {}))

    def columns(self) -> list[str]:
        cols = list(self.base) + history_names(self.plan())
        if self.months:
            cols += MONTH_FEATURES
        if self.weather:
            cols += WEATHER_FEATURES
        if self.holiday:
            cols.append("type_federal_holiday")
        cols += list(self.interactions)
        if self.hashed:
            cols += HASHED_FEATURES
        return cols


# The full boosted-model set: 4 base, 12 history, 12 month, 14 weather, 1 holiday, 10 interaction features.
BOOSTED = FeatureSet()
# Features known a week before departure: no weather of the flight day and no actual air time.
SCHEDULE_KNOWN = FeatureSet(weather=False, base=("fl_date_ordinal", "crs_elapsed_time", "distance"))
# Thirty-day, unshifted history with month and weather features.
LINEAR = FeatureSet(days=30, shift=0, history=dict(dep_delay_tail=False, arr_delay=False), holiday=False,
                    interactions=(), hashed=False)
# The linear set plus the federal-holiday flag and two date-airport interactions.
TUNED_LINEAR = FeatureSet(days=30, shift=0, history=dict(dep_delay_tail=False, arr_delay=False),
                          interactions=("orig_air_x_date", "dest_air_x_date"), hashed=False)


def with_split_hash(flights: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split_u`` in [0, 1) from a seeded hash of every raw column."""
    return flights.withColumn("split_u", uniform_hash(seed, *[F.col(c) for c in flights.columns]))


def with_missing_flags(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """``table`` with a flag ``FEATURE_missing`` (1 or 0) for each of ``features``, whose nulls stay."""
    return table.withColumns({f"{c}_missing": F.col(c).isNull().cast("int") for c in features})


def feature_table(flights: DataFrame, weather: DataFrame | None, holidays: DataFrame | None,
                  features: FeatureSet = BOOSTED, history: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Model rows: identifying columns, ``split_u``, the label and the chosen features.

    ``history`` is the table the daily series are built from (default: the
    flights themselves); scoring passes past flights plus the schedule.
    """
    plan = features.plan()
    rows = flights if "split_u" in flights.columns else with_split_hash(flights)
    out = attach_histories(rows, plan, history=history if history is not None else rows)
    if features.hashed and "taxi_out_7d_by_origin" not in history_names(plan):
        raise ValueError("hashed interactions need the 7-day taxi features")
    if features.weather:
        clean, _ = clean_weather(weather)
        out = join_weather(out, clean)
    if features.holiday:
        out = join_holidays(out, holidays)
    extra = [date_ordinal(F.col("fl_date")).alias("fl_date_ordinal")]
    if features.months:
        extra += month_flags("fl_date")
    if features.interactions:
        extra += interaction_columns("fl_date", features.interactions)
    if features.hashed:
        extra += hashed_interaction_columns("fl_date", "taxi_out_7d_by_origin", "taxi_in_7d_by_dest")
    out = out.select("*", *extra)
    ids = ["fl_date", "mkt_unique_carrier", "mkt_carrier_fl_num", "origin_airport_id", "dest_airport_id",
           "crs_dep_time", "tail_num"]
    label = [LABEL] if LABEL in out.columns else []
    return out.select(*ids, "split_u", *label, *[c for c in keep if c not in ids], *features.columns())


def stored_features(flights: DataFrame, *tables: DataFrame | None, history: DataFrame | None = None, **options) -> DataFrame:
    """The :func:`feature_table` of these tables, written once: flights are dealt out by day and stay there for all joins."""
    rows = flights if "split_u" in flights.columns else with_split_hash(flights)
    history = rows if history is None else history
    return stored_by_day(feature_table(rows.repartition("fl_date"), *tables, history=history, **options), "rows")
