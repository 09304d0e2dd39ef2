"""Interaction features: products of identifiers, date numbers and a stable tail-number hash.

Products are taken in double precision: an integer product of a day number and a
five-digit airport id, or of a 32-bit hash and a day number, would overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightcast.functions.dates import date_ordinal
from flightcast.operators.history import blank_as_null


def product(*factors: Column) -> Column:
    """Product as double; null when any factor is null."""
    out = factors[0].cast("double")
    for factor in factors[1:]:
        out = out * factor.cast("double")
    return out


def tail_hash(tail: Column) -> Column:
    """Unsigned value of the first 8 hex digits of MD5(tail_num); null for null, empty or blank tails.

    Stable across processes and machines, unlike a language runtime's string hash.
    """
    clean = blank_as_null(tail)
    return F.when(clean.isNotNull(),
                  F.conv(F.substring(F.md5(F.encode(clean, "UTF-8")), 1, 8), 16, 10).cast("double"))


def interaction_columns(date_col: str = "fl_date", names=None) -> list[Column]:
    """Products of the day number, airport ids and flight number (all five, or the named ones)."""
    day = date_ordinal(F.col(date_col))
    fl_num, orig, dest = F.col("mkt_carrier_fl_num"), F.col("origin_airport_id"), F.col("dest_airport_id")
    products = {
        "orig_air_x_date": (day, orig),
        "dest_air_x_date": (day, dest),
        "fl_num_x_date": (day, fl_num),
        "fl_num_x_orig_air": (fl_num, orig),
        "fl_num_x_dest_air": (fl_num, dest),
    }
    wanted = products if names is None else [n for n in products if n in set(names)]
    return [product(*products[n]).alias(n) for n in wanted]


def hashed_interaction_columns(date_col: str = "fl_date", taxi_out: str = "taxi_out_7d_by_origin",
                               taxi_in: str = "taxi_in_7d_by_dest") -> list[Column]:
    """Five products of the tail hash with the day number, airports and week-old taxi times."""
    h = tail_hash(F.col("tail_num"))
    day = date_ordinal(F.col(date_col))
    return [
        product(h, day).alias("tail_x_date"),
        product(h, day, F.col("dest_airport_id")).alias("tail_x_dest_air"),
        product(h, day, F.col("origin_airport_id")).alias("tail_x_orig_air"),
        product(h, F.col(taxi_out)).alias("taxi_out_7d_x_tail"),
        product(h, F.col(taxi_in)).alias("taxi_in_7d_x_tail"),
    ]
