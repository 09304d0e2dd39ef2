"""Lagged rolling means of per-key daily aggregates, the core history operator.

A history feature answers "what was this key's typical value over its last
``days`` observed days, ``shift`` observed days before this flight's day?".  The
recipe has three steps, all expressed with built-in DataFrame operations:

1. **Daily aggregate**: one row per (key, day) with the mean (or count) of the
   measure.  This is a hash aggregate with map-side partial aggregation, so a
   hub airport holding a large share of all flights is reduced to at most one
   row per day before anything is shuffled.
2. **Rolling frame**: per key, ordered by day, the mean of the non-null daily
   values in the row frame ``[-(shift + days - 1), -shift]``; null unless the
   frame holds at least two non-null values.  Positions are observed days, so
   calendar gaps do not count.  The window partitions the *daily* table by key;
   a key's partition holds one row per observed day, never raw flights.
3. **Attach**: left join of the rows to the rolled daily table on
   (key, day).  Because the day is part of the join key, even the busiest key is
   spread over as many join groups as it has days.  AQE turns the join into a
   broadcast join at run time when the daily table is small.

Several features that share a key share one daily aggregate, one window pass
and one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcast.config import stored

DATE = "fl_date"
_KEY = "_hist_key"
_DAY = "_hist_day"


@dataclass(frozen=True)
class RollingSpec:
    """One history feature of a key.

    ``agg`` is ``"mean"`` (mean of the non-null measure per day) or ``"count"``
    (number of rows per day with a non-null measure).
    """

    measure: str
    name: str
    days: int = 7
    shift: int = 7
    agg: str = "mean"

    @property
    def daily_name(self) -> str:
        return f"_daily_{self.agg}_{self.measure}"


# History features grouped by their key, one column or several.
Plan = Sequence[tuple[str | Sequence[str], Sequence[RollingSpec]]]


def blank_as_null(column: Column) -> Column:
    """A string key that is empty or only white space counts as missing."""
    return F.when(F.regexp_like(column, F.lit(r"^\s*$")), F.lit(None)).otherwise(column)


def key_column(df: DataFrame, key: str | Sequence[str]) -> Column:
    """The grouping value of ``key``: string keys treat blank values as null.

    Several columns form one key, which is null if any of them is.
    """
    if not isinstance(key, str):
        parts = [key_column(df, part) for part in key]
        return F.when(reduce(Column.__and__, [part.isNotNull() for part in parts]),
                      F.struct(*[part.alias(f"part{i}") for i, part in enumerate(parts)]))
    if dict(df.dtypes)[key] == "string":
        return blank_as_null(F.col(key))
    return F.col(key)


def _daily_expr(agg: str, measure: str) -> Column:
    if agg == "mean":
        return F.avg(measure)
    if agg == "count":
        return F.count(measure)
    raise ValueError(f"unknown daily aggregate {agg!r}")


def daily_series(df: DataFrame, key: str | Sequence[str], specs: Sequence[RollingSpec],
                 date_col: str = DATE) -> DataFrame:
    """One row per (key, day) occurring with a non-null key; columns ``_hist_key``, ``_hist_day``
    and one daily value per distinct (agg, measure) of ``specs``."""
    keyed = df.select(key_column(df, key).alias(_KEY), F.col(date_col).alias(_DAY), *_measures(specs))
    return keyed.where(F.col(_KEY).isNotNull()).groupBy(_KEY, _DAY).agg(*_daily_values(specs))


def _measures(specs: Sequence[RollingSpec]) -> list[Column]:
    return [F.col(m) for m in dict.fromkeys(s.measure for s in specs)]


def _daily_values(specs: Sequence[RollingSpec]) -> list[Column]:
    return [_daily_expr(s.agg, s.measure).cast("double").alias(s.daily_name)
            for s in {s.daily_name: s for s in specs}.values()]


def daily_tables(df: DataFrame, plan: Plan, date_col: str = DATE) -> list[DataFrame]:
    """The :func:`daily_series` of every key in ``plan``, from one scan of ``df``.

    All series are one aggregate over grouping sets, stored because each key reads its part of it.
    """
    keys = [f"_key{i}" for i in range(len(plan))]
    specs = [spec for _, own in plan for spec in own]
    keyed = df.select(*[key_column(df, key).alias(name) for name, (key, _) in zip(keys, plan)],
                      F.col(date_col).alias(_DAY), *_measures(specs))
    sets = [[F.col(name), F.col(_DAY)] for name in keys]
    grouped = keyed.groupingSets(sets, *keys, _DAY).agg(
        *[F.grouping(name).alias(f"{name}_unused") for name in keys], *_daily_values(specs))
    grouped = stored(grouped, "daily-series")
    return [grouped.where((F.col(f"{name}_unused") == 0) & F.col(name).isNotNull()).select(
        F.col(name).alias(_KEY), _DAY, *dict.fromkeys(s.daily_name for s in own)) for name, (_, own) in zip(keys, plan)]


def rolling_value(value: str, days: int, shift: int, min_values: int = 2) -> Column:
    """Mean of the non-null ``value`` over observed-day positions i-(shift+days-1) .. i-shift."""
    frame = (Window.partitionBy(_KEY).orderBy(_DAY)
             .rowsBetween(-(shift + days - 1), -shift))
    return F.when(F.count(value).over(frame) >= min_values, F.avg(value).over(frame))


def rolled_series(daily: DataFrame, specs: Sequence[RollingSpec]) -> DataFrame:
    """Add one rolled column per spec to a :func:`daily_series` table."""
    return daily.select(_KEY, _DAY, *dict.fromkeys(s.daily_name for s in specs),
                        *[rolling_value(s.daily_name, s.days, s.shift).alias(s.name) for s in specs])


def keyed_history(df: DataFrame, key: str, specs: Sequence[RollingSpec],
                  date_col: str = DATE, keep_daily: bool = False) -> DataFrame:
    """The rolled daily table of one key: (key, day, features...)."""
    rolled = rolled_series(daily_series(df, key, specs, date_col), specs)
    cols = [F.col(_KEY).alias(key), F.col(_DAY).alias(date_col)]
    if keep_daily:
        cols += [F.col(n) for n in dict.fromkeys(s.daily_name for s in specs)]
    cols += [F.col(s.name) for s in specs]
    return rolled.select(*cols)


def attach_series(df: DataFrame, key: str | Sequence[str], specs: Sequence[RollingSpec], daily: DataFrame,
                  date_col: str = DATE) -> DataFrame:
    """Left-join the history features of ``key``, rolled from its ``daily`` series, to every row of ``df``.

    Row count is unchanged because the rolled table has one row per (key, day).  A null key gets null.
    """
    rolled = rolled_series(daily, specs).select(_KEY, _DAY, *[s.name for s in specs])
    probe_key = "_probe_key"
    probe = df.withColumn(probe_key, key_column(df, key))
    joined = probe.join(rolled, (F.col(probe_key) == F.col(_KEY)) & (F.col(date_col) == F.col(_DAY)), "left")
    return joined.drop(probe_key, _KEY, _DAY)


def attach_histories(df: DataFrame, plan: Plan, history: DataFrame | None = None, date_col: str = DATE) -> DataFrame:
    """Attach the features of every (key, specs) group of ``plan``: one window pass and one join per key.

    ``history`` holds the rows that the daily series are built from (default ``df``); scoring passes past flights
    plus the scheduled ones.  It is read once, however many keys there are.
    """
    source = df if history is None else history
    series = (daily_tables(source, plan, date_col) if len(plan) > 1
              else [daily_series(source, key, specs, date_col) for key, specs in plan])
    for (key, specs), daily in zip(plan, series):
        df = attach_series(df, key, specs, daily, date_col)
    return df
