"""Categorical encoders: one-hot flags against a given list, and weather condition encodings."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Condition tokens the weather service reports, comma-plus-space separated.
CONDITION_SEPARATOR = ", "
# Tokens that models use as flags; "Clear" is the baseline in the models and a flag in profiles.
MODEL_CONDITIONS = ["Overcast", "Partially cloudy", "Rain", "Snow"]
PROFILE_CONDITIONS = ["Clear", "Overcast", "Partially cloudy", "Rain", "Snow"]


def snake(value: str) -> str:
    """Column-name form of a category: lower case, runs of other characters as one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")


def one_hot(column: str, categories: Sequence[str], prefix: str | None = None) -> list[Column]:
    """``{prefix}_{category}`` flags: 1 when the value equals the category exactly, else 0.

    Null or any unlisted value gives all zeros; no level is dropped.
    """
    prefix = prefix or column
    return [F.coalesce((F.col(column) == F.lit(c)).cast("int"), F.lit(0)).alias(f"{prefix}_{snake(c)}")
            for c in categories]


def with_one_hot(df: DataFrame, column: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    return df.select("*", *one_hot(column, categories, prefix))


def condition_tokens(column: Column) -> Column:
    """The tokens of a conditions value split on ', ' (an array; null for null)."""
    return F.split(column, F.lit(CONDITION_SEPARATOR), -1)


def condition_flag(column: Column, token: str) -> Column:
    """1 when the conditions value, split on ', ', holds ``token`` exactly; 0 otherwise or when null."""
    return F.coalesce(F.array_contains(condition_tokens(column), F.lit(token)).cast("int"), F.lit(0))


def condition_flags(column: Column, tokens: Sequence[str], prefix: str) -> list[Column]:
    return [condition_flag(column, t).alias(f"{prefix}{snake(t)}") for t in tokens]


def sorted_token_set(column: Column) -> Column:
    """Distinct non-empty tokens sorted by code point; an empty array for null."""
    tokens = F.filter(condition_tokens(column), lambda t: t != F.lit(""))
    return F.coalesce(F.array_sort(F.array_distinct(tokens)), F.array().cast("array<string>"))


def wind_visibility_ratio(wspd: Column, visibility: Column) -> Column:
    """(wspd + 0.01) / (visibility + 0.01); null if either is null.  The offset keeps zero visibility finite."""
    return F.try_divide(wspd + F.lit(0.01), visibility + F.lit(0.01))
