"""Weather-service tables: request lists, parsing of stored answers and merging into daily weather.

The service itself is not called here.  A fetcher (any HTTP client) consumes the
request table and stores each answer as a row of ``weather_responses``
(request_id, city_name, fl_date, requested_at, payload).  These jobs turn that
table into weather records with built-in JSON functions only, so parsing runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcast.operators.enrich import WEATHER_KEY, WEATHER_VALUES, blank_conditions_as_null

# Fixed request settings: a whole local day, aggregated to one 24-hour record, metric units, JSON.
REQUEST_SETTINGS = {
    "aggregate_hours": 24,
    "unit_group": "metric",
    "content_type": "json",
    "day_start_time": "0:0:00",
    "day_end_time": "0:0:00",
}
DAY_START_SUFFIX = "T00:00:00"
DAY_END_SUFFIX = "T23:59:00"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def city_dates(history: DataFrame, *more: DataFrame) -> DataFrame:
    """Distinct (fl_date, city_name) over origin and destination cities of all given flight tables."""
    out = None
    for t in (history, *more):
        pairs = t.select("fl_date", F.explode(F.array("origin_city_name", "dest_city_name")).alias("city_name"))
        out = pairs if out is None else out.unionByName(pairs)
    return out.where(F.col("city_name").isNotNull()).distinct()


def _typed_number(record: Column, field: str) -> Column:
    value = F.variant_get(record, f"$.{field}", "variant")
    return F.when(F.regexp_like(F.schema_of_variant(value), F.lit(_NUMERIC)),
                  F.try_variant_get(value, "$", "double"))


def _typed_string(record: Column, field: str) -> Column:
    value = F.variant_get(record, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def _is_json(text: Column, field: str, kind: str) -> Column:
    """Whether ``field`` of the JSON object in ``text`` has the JSON type ``kind``."""
    return F.schema_of_variant(F.variant_get(F.try_parse_json(text), f"$.{field}", "variant")).startswith(kind)


def parse_responses(responses: DataFrame) -> DataFrame:
    """One weather record per stored answer; ``parsed`` is false (and fields null) for unusable answers.

    An answer is usable when the payload is a JSON object without ``errorCode``,
    its ``locations`` object is non-empty and the first location (in text order)
    has a non-empty ``values`` array.  The record is that array's first element;
    each field is null on its own when missing, null or of another JSON type.
    """
    # Inside brackets, text after the object is a second element or an error, and so are single quotes.
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    payload = F.when(F.size(alone) == 1, F.col("payload"))
    top_keys = F.json_object_keys(payload)
    locations = F.get_json_object(payload, "$.locations")
    first_location = F.get(F.map_values(F.from_json(locations, "map<string,string>")), 0)
    values = F.get_json_object(first_location, "$.values")
    usable = (top_keys.isNotNull() & _is_json(payload, "locations", "OBJECT") & _is_json(first_location, "values", "ARRAY") & ~F.array_contains(top_keys, F.lit("errorCode"))
              & (F.size(F.json_object_keys(locations)) > 0)
              & F.coalesce(F.json_array_length(values) > 0, F.lit(False)))
    usable = F.coalesce(usable, F.lit(False))
    record = F.try_parse_json(F.when(usable, F.get_json_object(first_location, "$.values[0]")))
    return responses.select(
        "request_id", "city_name", "fl_date", "requested_at",
        _typed_number(record, "wspd").alias("wspd"),
        _typed_number(record, "visibility").alias("visibility"),
        _typed_string(record, "weathertype").alias("weathertype"),
        _typed_string(record, "conditions").alias("conditions"),
        usable.alias("parsed"))


def request_table(pairs: DataFrame) -> DataFrame:
    """Service request parameters for each (fl_date, city_name): one whole day, 24-hour aggregate."""
    day = F.date_format("fl_date", "yyyy-MM-dd")
    return pairs.select(
        "fl_date", "city_name", F.col("city_name").alias("location"),
        F.concat(day, F.lit(DAY_START_SUFFIX)).alias("start_datetime"),
        F.concat(day, F.lit(DAY_END_SUFFIX)).alias("end_datetime"),
        *[F.lit(v).alias(k) for k, v in REQUEST_SETTINGS.items()])


def missing_requests(pairs: DataFrame, weather: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests for the pairs that have no weather row and no usable stored answer yet.

    Anti-joins make a rerun after a partial fetch list only what is still missing.
    """
    have_weather = weather.select(*WEATHER_KEY).where(F.col("city_name").isNotNull()).distinct()
    have_answer = parsed.where("parsed").select(*WEATHER_KEY).distinct()
    todo = (pairs.join(have_weather, WEATHER_KEY, "left_anti")
            .join(have_answer, WEATHER_KEY, "left_anti"))
    return request_table(todo)


def latest_answers(parsed: DataFrame) -> DataFrame:
    """Per (fl_date, city_name), the usable record with the latest requested_at (ties: larger request_id).

    A max over a struct led by the ordering fields: one aggregation with map-side
    partial aggregation, so retried keys cost nothing extra.
    """
    best = F.max(F.struct("requested_at", "request_id", *WEATHER_VALUES)).alias("_best")
    agg = parsed.where("parsed").groupBy(*WEATHER_KEY).agg(best)
    return agg.select(*WEATHER_KEY, *[F.col(f"_best.{c}").alias(c) for c in WEATHER_VALUES],
                      F.col("_best.request_id").alias("request_id"),
                      F.col("_best.requested_at").alias("requested_at"))


def upsert_weather(clean_weather: DataFrame, parsed: DataFrame) -> DataFrame:
    """Daily weather with each city-day's newest usable answer replacing or adding its row.

    ``source`` is 'response' for replaced or added keys and 'weather' for untouched ones.
    """
    answers = blank_conditions_as_null(latest_answers(parsed)).select(
        *WEATHER_KEY, *WEATHER_VALUES, F.lit("response").alias("source"))
    kept = (clean_weather.join(answers.select(*WEATHER_KEY), WEATHER_KEY, "left_anti")
            .select(*WEATHER_KEY, *WEATHER_VALUES, F.lit("weather").alias("source")))
    return answers.unionByName(kept)
