"""CSV staging with declared schemas, appends, SQL over named tables, ordering and category lists."""

import os
import tempfile

from conftest import data_root
from flightcast.schemas import WEATHER
from flightcast.sources.files import append_csv, read_csv_table, run_sql
from flightcast.sources.tables import read_table


def test_csv_round_trip_with_index_and_append(spark):
    weather = read_table(spark, os.path.join(data_root(), "sf0.001"), "weather")
    out = tempfile.mkdtemp(prefix="flightcast-csv-test-")
    # Write with a leading unnamed index column, as single-machine tools do.
    from pyspark.sql import functions as F
    indexed = weather.select(F.monotonically_increasing_id().cast("int").alias("_index"), *weather.columns)
    indexed.write.mode("overwrite").option("header", True).option("nullValue", "").csv(os.path.join(out, "a"))
    back = read_csv_table(spark, os.path.join(out, "a"), WEATHER, with_index=True)
    assert back.columns == WEATHER.fieldNames() and back.count() == weather.count()
    append_csv(weather, os.path.join(out, "b"))
    append_csv(weather, os.path.join(out, "b"))
    again = read_csv_table(spark, os.path.join(out, "b"), WEATHER, null_value="\\N")
    assert again.count() == 2 * weather.count()
    assert again.subtract(weather).count() == 0


def test_sql_over_named_tables(spark):
    f = read_table(spark, os.path.join(data_root(), "sf0.001"), "flights")
    got = run_sql(spark, "SELECT count(*) AS n FROM flights WHERE arr_delay > 0", {"flights": f}).first()["n"]
    assert got == f.where("arr_delay > 0").count()
