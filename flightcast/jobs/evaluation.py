"""Evaluation jobs that score a simple, fixed predictor over all flights.

The departure delay serves as the predictor of the arrival delay, and a logistic
transform of it as the late-arrival probability.  The same metric operators
score the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.functions.labels import binarize, late_label, logistic_score
from flightcast.operators import metrics
from flightcast.sources.tables import read_table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    f = read_table(spark, folder, "flights").where(F.col("dep_delay").isNotNull())
    return f.select(late_label(F.col("arr_delay")).alias("y"), F.col("dep_delay").alias("score"),
                    logistic_score(F.col("dep_delay")).alias("p"))


_SCORED_CTE = ("WITH s AS (SELECT CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS y, dep_delay AS score, "
               "1.0 / (1.0 + exp(-dep_delay / 10.0)) AS p FROM flights WHERE dep_delay IS NOT NULL), "
               "b AS (SELECT y, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS yhat FROM s)")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R², RMSE and MAE of the departure delay as a predictor of the arrival delay."""
    f = read_table(spark, folder, "flights")
    return metrics.regression_metrics(f, "arr_delay", "dep_delay")


REGRESSION_METRICS_SQL = """
SELECT count(*) AS n,
       CASE WHEN var_pop(arr_delay) > 0 THEN 1 - sum(power(arr_delay - dep_delay, 2)) / (var_pop(arr_delay) * count(*)) END AS r2,
       sqrt(avg(power(arr_delay - dep_delay, 2))) AS rmse, avg(abs(arr_delay - dep_delay)) AS mae
FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the departure delay as a late-arrival score."""
    return metrics.roc_auc(_scored(spark, folder), "y", "score")


ROC_AUC_SQL = """
WITH s AS (SELECT CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS y, dep_delay AS score FROM flights WHERE dep_delay IS NOT NULL),
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT sum(pos + neg) AS n, sum(pos) AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the late-arrival score binarized at 0.5."""
    s = _scored(spark, folder)
    return metrics.confusion_counts(s.select("y", binarize(F.col("p"), 0.5).alias("yhat")), "y", "yhat")


CONFUSION_MATRIX_SQL = _SCORED_CTE + """,
cells AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v))
SELECT actual, predicted, count(b.y) AS n_rows FROM cells LEFT JOIN b ON b.y = actual AND b.yhat = predicted
GROUP BY actual, predicted
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision and recall of the late-arrival score at threshold 0.5."""
    return metrics.classification_metrics(_scored(spark, folder), "y", "p", 0.5)


CLASSIFICATION_METRICS_SQL = _SCORED_CTE + """,
c AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn, count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn FROM b)
SELECT tp + fp + tn + fn AS n,
       coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall
FROM c
"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and recall of the late-arrival score at thresholds 0.05, 0.10, ..., 0.95."""
    return metrics.threshold_sweep(_scored(spark, folder), "y", "p")


THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS y, 1.0 / (1.0 + exp(-dep_delay / 10.0)) AS p
           FROM flights WHERE dep_delay IS NOT NULL),
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k))
SELECT threshold,
       coalesce(count(*) FILTER (WHERE (CASE WHEN p > threshold THEN 1 ELSE 0 END) = y) / nullif(count(*), 0), 0) AS accuracy,
       coalesce(count(*) FILTER (WHERE y = 1 AND p > threshold) / nullif(count(*) FILTER (WHERE y = 1), 0), 0) AS recall
FROM t, s GROUP BY threshold
"""
