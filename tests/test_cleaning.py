"""Fences, outliers, imputation, sampling, splitting and paging."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from flightcast.jobs import cleaning
from flightcast.operators import sampling
from flightcast.operators.cleaning import fence_table, impute, remove_outliers
from flightcast.operators.sampling import split_column


def test_fence_example(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [(None,)], "x double")
    r = fence_table(df, ["x"]).first()
    assert (r["n"], r["q1"], r["q3"], r["lower"], r["upper"]) == (5, 2.0, 4.0, -1.0, 7.0)
    kept = sorted(x["x"] for x in remove_outliers(df, "x").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]


def test_equal_quartiles_reject_everything_and_leave_nulls(spark):
    df = spark.createDataFrame([(5.0,)] * 4 + [(None,)], "x double")
    assert remove_outliers(df, "x").count() == 0
    filled = impute(df, ["x"]).collect()
    assert sum(1 for r in filled if r["x"] is None) == 1


def test_approx_fences_within_rank_error(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = cleaning.approx_iqr_fences(spark, path).first()
    vals = sorted(r[0] for r in spark.read.parquet(f"{path}/flights.parquet")
                  .where("arr_delay IS NOT NULL").select("arr_delay").collect())
    n = len(vals)
    assert got["n"] == n
    for q, p in ((got["q1"], 0.25), (got["q3"], 0.75)):
        ranks = [j + 1 for j, v in enumerate(vals) if v == q]
        assert any(abs(j - p * n) <= 0.001 * n + 1 for j in ranks)
    assert abs(got["lower"] - (got["q1"] - 1.5 * got["iqr"])) < 1e-9


def test_sample_is_exact_reproducible_and_a_sub_multiset(spark):
    path = os.path.join(data_root(), "sf0.01")
    a = cleaning.sample_flights(spark, path, n=1000, seed=17)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert len(rows_a) == 1000
    assert rows_a == sorted(map(tuple, cleaning.sample_flights(spark, path, n=1000, seed=17).collect()), key=str)
    assert rows_a != sorted(map(tuple, cleaning.sample_flights(spark, path, n=1000, seed=18).collect()), key=str)
    assert all(r[-1] is not None and r[-1] < 300 for r in rows_a)
    small = cleaning.sample_flights(spark, os.path.join(data_root(), "sf0.001"), n=10 ** 7)
    eligible = spark.read.parquet(os.path.join(data_root(), "sf0.001", "flights.parquet")).where("arr_delay < 300")
    assert small.count() == eligible.count()


def test_split_is_partition_independent_and_near_ratio(spark):
    path = os.path.join(data_root(), "odd")
    one = cleaning.train_test_split(spark, path)
    flights = spark.read.parquet(f"{path}/flights.parquet")
    many = flights.repartition(7).select(split_column(flights, 17, 0.75).alias("split"), *flights.columns)
    count = lambda df: dict((r["split"], r["count"]) for r in df.groupBy("split").count().collect())
    assert count(one) == count(many)
    n = flights.count()
    share = count(one)["train"] / n
    assert abs(share - 0.75) <= 3 * (0.1875 / n) ** 0.5 + 0.001
    # Exact repeats land on the same side.
    sides = flights.select(split_column(flights, 17, 0.75).alias("s"), *flights.columns) \
        .groupBy(*flights.columns).agg(F.countDistinct("s").alias("d"))
    assert sides.where("d > 1").count() == 0


def test_pages_cover_rows_once(spark):
    path = os.path.join(data_root(), "sf0.001")
    from flightcast.operators.sampling import page
    from flightcast.sources.tables import read_table
    f = read_table(spark, path, "flights")
    n = f.count()
    seen = 0
    for offset in range(0, n, 1000):
        seen += page(f, cleaning.PAGE_ORDER, offset, 1000).count()
    assert seen == n


def test_samples_number_only_rows_that_can_be_drawn(spark, monkeypatch):
    rows = spark.range(5000).select((F.col("id") % 4900).alias("a"), F.lit("x").alias("b"))
    counted = rows.groupBy("a", "b").agg(F.count("*").alias("copies"))
    copies = counted.select("a", "b", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    expected = [sampling.exact_sample(copies, n, 3, ["a", "b", "copy"]).select("a", "b").collect() for n in (50, 9000)]
    eligible, draw = [], sampling.exact_sample
    monkeypatch.setattr(sampling, "exact_sample", lambda df, *a: eligible.append(df.count()) or draw(df, *a))
    for broadcast in (1000, 0):
        monkeypatch.setattr(sampling, "BROADCAST_KEYS", broadcast)
        found = [sampling.sample_with_repeats(rows, n, 3).collect() for n in (50, 9000)]
        assert list(map(sorted, found)) == list(map(sorted, expected))
    assert eligible[0] <= 250 and eligible[1] == 5000
    assert sampling.sample_with_repeats(rows.limit(0), 5, 3).count() == 0
