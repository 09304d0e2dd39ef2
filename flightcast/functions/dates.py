"""Date encodings: day numbers, month flags and season flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days from 0001-01-01 (day 1 of the proleptic Gregorian calendar) to 1970-01-01.
ORDINAL_OF_EPOCH = 719163

# Months of each season flag: winter is December to February.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def date_ordinal(column: Column) -> Column:
    """Proleptic Gregorian day number of a date, 0001-01-01 being 1 (2019-01-01 is 737060)."""
    return (F.unix_date(column).cast("long") + F.lit(ORDINAL_OF_EPOCH)).cast("long")


def with_date_ordinal(df: DataFrame, date_col: str = "fl_date", name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"{date_col}_ordinal", date_ordinal(F.col(date_col)))


def month_flags(date_col: str = "fl_date", prefix: str = "month_") -> list[Column]:
    """Twelve 0/1 flags, one per calendar month; all twelve exist whatever months occur."""
    month = F.month(F.col(date_col))
    return [F.coalesce((month == m).cast("int"), F.lit(0)).alias(f"{prefix}{m}") for m in range(1, 13)]


def season_flags(date_col: str = "fl_date", prefix: str = "season_") -> list[Column]:
    """Four 0/1 season flags; exactly one is 1 for a non-null date."""
    month = F.month(F.col(date_col))
    return [F.coalesce(month.isin(*months).cast("int"), F.lit(0)).alias(f"{prefix}{name}")
            for name, months in SEASONS.items()]


def with_month_dummies(df: DataFrame, date_col: str = "fl_date") -> DataFrame:
    return df.select("*", *month_flags(date_col))


def with_season_dummies(df: DataFrame, date_col: str = "fl_date") -> DataFrame:
    return df.select("*", *season_flags(date_col))
