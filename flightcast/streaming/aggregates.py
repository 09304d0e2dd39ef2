"""Structured Streaming jobs that keep daily tables current as rows arrive.

Both jobs are stateful streaming aggregations keyed by a day and an entity.
Rows for old days may arrive late, so no watermark drops them: the state holds
one small row per key (airport-day or city-day), which grows with the calendar,
not with the number of rows received.

Progress (source offsets and aggregation state) lives in the checkpoint folder.
Each micro-batch emits the complete aggregate and ``foreachBatch`` overwrites
the output table with it, so replaying a batch after a failure rewrites the same
table: a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightcast.config import is_file
from flightcast.operators.enrich import WEATHER_KEY, WEATHER_VALUES
from flightcast.sources.weather_service import parse_responses


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_to_completion(aggregate: DataFrame, output: str, checkpoint: str, mode: str = "complete") -> None:
    """Process everything available now, then stop; the checkpoint keeps progress for the next run."""
    query = (aggregate.writeStream.outputMode(mode)
             .foreachBatch(_overwrite_sink(output))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def airport_daily_counts(stream: DataFrame) -> DataFrame:
    """Per (origin_airport_id, fl_date): rows received and mean departure delay, over all rows ever received."""
    agg = (stream.where(F.col("origin_airport_id").isNotNull())
           .groupBy("origin_airport_id", "fl_date")
           .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("dep_delay").alias("_sum"),
                F.count("dep_delay").alias("_n")))
    return agg.select("origin_airport_id", "fl_date", "n_flights",
                      F.try_divide(F.col("_sum"), F.col("_n").cast("double")).alias("mean_dep_delay"))


def latest_weather(stream: DataFrame) -> DataFrame:
    """Per (fl_date, city_name): the usable answer with the latest requested_at (ties: larger request_id)."""
    parsed = parse_responses(stream).where("parsed")
    best = F.max(F.struct("requested_at", "request_id", *WEATHER_VALUES)).alias("_best")
    agg = parsed.groupBy(*WEATHER_KEY).agg(best)
    return agg.select(*WEATHER_KEY, *[F.col(f"_best.{c}").alias(c) for c in WEATHER_VALUES],
                      F.col("_best.request_id").alias("request_id"),
                      F.col("_best.requested_at").alias("requested_at"))


def file_stream(spark: SparkSession, path: str, schema: StructType, batch_size: int = 1 << 30) -> DataFrame:
    """A Parquet file stream in arrival order, files of about ``batch_size`` bytes per micro-batch.

    Each micro-batch reports from every state partition and writes the whole table, so their number follows the amount
    of data and not the number of files.  ``path`` is a folder that receives files; a single stored file is streamed
    from its folder with a name filter.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
