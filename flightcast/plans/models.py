"""Delay models end to end: feature rows, reproducible splits, fitting, scoring and persisted artifacts.

Every model job reads the tables, builds its feature rows as one lazy plan,
splits rows by the seeded ``split_u`` hash (training rows have
``split_u < train share``), fits statistics and models on training rows only,
and writes its artifacts (split assignment, model, predictions, metrics) below
an output folder.  The returned DataFrame is the job's summary table.
"""

from __future__ import annotations

import os
from typing import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from flightcast.config import materialize
from flightcast.functions.dates import date_ordinal
from flightcast.operators import linear, metrics, partials
from flightcast.operators.cleaning import impute
from flightcast.operators.scaled_linear import ScaledLinearModel, load_scaled_linear, scaling
from flightcast.plans.artifacts import summary, write
from flightcast.plans.features import (BOOSTED, LABEL, LINEAR, TUNED_LINEAR, FeatureSet, history_names, stored_features,
                                       with_split_hash)
from flightcast.schemas import ID_COLUMNS

SEED = 17
TRAIN_SHARE = 0.75
# Grid of the tuned linear model: penalty x strength x loss.
GRID_PENALTIES = ["l2", "l1", "elasticnet"]
GRID_ALPHAS = [0.0001, 0.001, 0.01]
GRID_LOSSES = [linear.SQUARED, linear.HUBER, linear.EPS_INSENSITIVE, linear.SQ_EPS_INSENSITIVE]
GRID_EPSILON = 0.1
GRID_FOLDS = 5
SCHEDULE_FEATURES = ["crs_elapsed_time", "distance", "crs_dep_time", "fl_date_ordinal"]


def is_train(share: float) -> F.Column:
    return F.col("split_u") < F.lit(share)


# --- least-squares pipelines -------------------------------------------------------

def fit_and_score_ols(rows: DataFrame, features: Sequence[str], label: str, train_share: float,
                      out: str) -> dict:
    """Split, fit least squares on training rows, score both sides; writes split, model and metrics."""
    rows = rows.withColumn("split", F.when(is_train(train_share), "train").otherwise("test"))
    write(rows.select(*[c for c in ID_COLUMNS if c in rows.columns], "split_u", "split"),
           os.path.join(out, "split"))
    train = rows.where("split = 'train'")
    means, stds = scaling(train, features)
    theta, _ = linear.fit_linear(train.select(label, *scaled_columns(features, means, stds)), features, label,
                                 [linear.LinearSpec()])
    model = ScaledLinearModel(float(theta[0][0]), tuple(features), tuple(map(float, theta[0][1:])), means, stds)
    model.save(rows.sparkSession, os.path.join(out, "model"))
    scored = rows.withColumn("prediction", model.prediction())
    scores = {r["split"]: r for r in metrics.regression_metrics(scored, label, "prediction", by=["split"]).collect()}
    tr, te = scores.get("train"), scores.get("test")
    return {"n_train": tr["n"] if tr else 0, "n_test": te["n"] if te else 0,
            "r2_test": te["r2"] if te else None, "r2_train": tr["r2"] if tr else None}


METRIC_SCHEMA = StructType([StructField("n_train", LongType()), StructField("n_test", LongType()),
                            StructField("r2_test", DoubleType()), StructField("r2_train", DoubleType())])

BASELINE_FEATURES = ["fl_date_ordinal", "mkt_carrier_fl_num", "origin_airport_id", "dest_airport_id",
                     "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance"]


def baseline_model(spark: SparkSession, flights: DataFrame, out: str) -> DataFrame:
    """Schedule columns, trimmed-mean imputation fitted on training rows, scaling, 80/20 split, least squares."""
    rows = with_split_hash(flights, SEED).select(
        *ID_COLUMNS, "split_u", date_ordinal(F.col("fl_date")).alias("fl_date_ordinal"),
        "crs_arr_time", "crs_elapsed_time", "distance", LABEL)
    train_share = 0.8
    rows = materialize(rows)
    rows = impute(rows, [LABEL, "crs_elapsed_time"], fitted_on=rows.where(is_train(train_share)))
    rows = rows.na.drop(subset=[LABEL, *BASELINE_FEATURES])
    result = fit_and_score_ols(rows, BASELINE_FEATURES, LABEL, train_share, out)
    return summary(spark, result, METRIC_SCHEMA, os.path.join(out, "metrics"))


def labelled(flights: DataFrame, weather: DataFrame, holidays: DataFrame, features: FeatureSet) -> DataFrame:
    """Feature rows with the label's nulls filled by the trimmed mean of all rows."""
    rows = stored_features(flights, weather, holidays, features=features)
    return impute(rows, [LABEL], fitted_on=rows)


def linear_model(spark: SparkSession, flights: DataFrame, weather: DataFrame, out: str) -> DataFrame:
    """Thirty-day history, month and weather features; rows with a missing feature dropped; least squares."""
    train_share = TRAIN_SHARE
    rows = labelled(flights, weather, None, LINEAR)
    cols = LINEAR.columns()
    rows = rows.na.drop(subset=[LABEL, *cols])
    result = fit_and_score_ols(rows, cols, LABEL, train_share, out)
    return summary(spark, result, METRIC_SCHEMA, os.path.join(out, "metrics"))


def ols_terms(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """Unscaled least squares of the arrival delay on four schedule features, one row per term."""
    rows = flights.select(LABEL, "crs_elapsed_time", "distance", "crs_dep_time",
                          date_ordinal(F.col("fl_date")).alias("fl_date_ordinal")).na.drop()
    model = Pipeline(stages=[VectorAssembler(inputCols=SCHEDULE_FEATURES, outputCol="features"),
                             LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal", regParam=0.0)]).fit(rows)
    lr = model.stages[-1]
    s = lr.summary
    coefs = [("intercept", float(lr.intercept))] + list(zip(SCHEDULE_FEATURES, map(float, lr.coefficients)))
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()),
                         StructField("n", LongType()), StructField("r2", DoubleType())])
    return spark.createDataFrame([(t, c, int(s.numInstances), float(s.r2)) for t, c in coefs], schema)


# --- penalized and robust fits -------------------------------------------------------

def standardized_rows(flights: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows with label and the four schedule features present, features standardized (population std)."""
    rows = flights.select(*extra, LABEL, "crs_elapsed_time", "distance", "crs_dep_time",
                          date_ordinal(F.col("fl_date")).alias("fl_date_ordinal")).na.drop(
        subset=[LABEL, *SCHEDULE_FEATURES])
    return rows.select(*extra, LABEL, *zscores(rows, SCHEDULE_FEATURES))


def zscores(fitted_on: DataFrame, columns: Sequence[str]) -> list[F.Column]:
    """(x - mean) / population std per column, with statistics of ``fitted_on`` from one aggregate.

    Null stays null and a column with std 0 scales to 0.
    """
    return scaled_columns(columns, *scaling(fitted_on, columns))


def scaled_columns(columns: Sequence[str], means: Sequence[float], stds: Sequence[float]) -> list[F.Column]:
    return [(((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)) if std else F.when(F.col(c).isNotNull(), F.lit(0.0)))
            .alias(c) for c, mean, std in zip(columns, means, stds)]


TERM_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()),
                          StructField("objective", DoubleType())])


def penalized_terms(spark: SparkSession, flights: DataFrame, spec: linear.LinearSpec) -> DataFrame:
    """Coefficients (standardized scale) and the minimal objective of one penalized fit."""
    rows = linear.spread(standardized_rows(flights)).cache()
    theta, _ = linear.fit_linear(rows, SCHEDULE_FEATURES, LABEL, [spec], max_iter=500, tol=1e-13)
    score = linear.score_linear(rows, SCHEDULE_FEATURES, LABEL, [spec], theta)[0]
    rows.unpersist()
    terms = ["intercept", *SCHEDULE_FEATURES]
    return spark.createDataFrame([(t, float(v), float(score["objective"])) for t, v in zip(terms, theta[0])],
                                 TERM_SCHEMA)


def grid_specs(folds: int | None) -> list[tuple[str, float, str, linear.LinearSpec]]:
    """(penalty, alpha, loss, spec) for every grid candidate and held-out fold (or once without folds)."""
    out = []
    for penalty in GRID_PENALTIES:
        for alpha in GRID_ALPHAS:
            for loss in GRID_LOSSES:
                for f in (range(folds) if folds else [None]):
                    out.append((penalty, alpha, loss, linear.LinearSpec(
                        loss, alpha, linear.PENALTY_L1_SHARE[penalty], GRID_EPSILON, f)))
    return out


GRID_SCHEMA = StructType([StructField("penalty", StringType()), StructField("alpha", DoubleType()),
                          StructField("loss", StringType()), StructField("mean_r2", DoubleType()),
                          StructField("mean_mae", DoubleType()), StructField("rank_r2", IntegerType()),
                          StructField("best", BooleanType())])


def grid_search_rows(spark: SparkSession, rows: DataFrame, features: Sequence[str], out: str,
                     folds: int = GRID_FOLDS) -> tuple[DataFrame, tuple, np.ndarray]:
    """Cross-validate every grid candidate on ``rows`` (which carry a ``fold`` column), refit the best
    by mean R² on all rows, and write the grid and the refit coefficients."""
    specs = grid_specs(folds)
    rows = linear.spread(rows).cache()
    theta, converged = linear.fit_linear(rows, features, LABEL, [s for *_, s in specs], fold_col="fold", max_iter=100,
                                         tol=1e-9)
    scores = linear.score_linear(rows, features, LABEL, [s for *_, s in specs], theta, fold_col="fold")
    table = {}
    for (penalty, alpha, loss, _), sc in zip(specs, scores):
        table.setdefault((penalty, alpha, loss), []).append(sc)
    cand = []
    for key, folds_scores in table.items():
        r2s = [s["r2"] for s in folds_scores if s["r2"] is not None]
        maes = [s["mae"] for s in folds_scores if s["mae"] is not None]
        cand.append((*key, float(np.mean(r2s)) if r2s else None, float(np.mean(maes)) if maes else None))
    order = sorted(range(len(cand)), key=lambda i: (-(cand[i][3] if cand[i][3] is not None else -np.inf), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    grid = [(*c, rank[i], rank[i] == 1) for i, c in enumerate(cand)]
    best = grid[order[0]]
    spec = linear.LinearSpec(best[2], best[1], linear.PENALTY_L1_SHARE[best[0]], GRID_EPSILON, None)
    refit, _ = linear.fit_linear(rows, features, LABEL, [spec], max_iter=200, tol=1e-10)
    rows.unpersist()
    grid_df = write(spark.createDataFrame(grid, GRID_SCHEMA), os.path.join(out, "grid"))
    settled = [(*key[:3], key[3].holdout_fold, bool(ok)) for key, ok in zip(specs, converged)]
    write(spark.createDataFrame(settled, "penalty string, alpha double, loss string, fold int, converged boolean"),
          os.path.join(out, "convergence"))
    coef_schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    write(spark.createDataFrame([(t, float(v)) for t, v in zip(["intercept", *features], refit[0])],
                                 coef_schema), os.path.join(out, "coefficients"))
    return grid_df, best, refit


def grid_search(spark: SparkSession, flights: DataFrame, out: str) -> DataFrame:
    """36 candidates of penalty, strength and loss, 5 hash-assigned folds, ranked by mean held-out R²."""
    raw = with_split_hash(flights, SEED)
    rows = standardized_rows(raw, extra=["split_u"]).withColumn(
        "fold", F.floor(F.col("split_u") * GRID_FOLDS).cast("int"))
    grid_df, _, _ = grid_search_rows(spark, rows, SCHEDULE_FEATURES, out)
    return grid_df


TUNED_SCHEMA = StructType([StructField("best_penalty", StringType()), StructField("best_alpha", DoubleType()),
                           StructField("best_loss", StringType()), StructField("cv_mean_r2", DoubleType()),
                           StructField("cv_mean_mae", DoubleType()), StructField("test_r2", DoubleType()),
                           StructField("n_train", LongType()), StructField("n_test", LongType())])


def tuned_rows(flights: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flights with all features of the tuned linear model present."""
    return stored_features(flights, weather, holidays, features=TUNED_LINEAR).na.drop(subset=TUNED_LINEAR.columns())


def explain_tuned_model(spark: SparkSession, flights: DataFrame, weather: DataFrame, holidays: DataFrame,
                        saved: str) -> DataFrame:
    """Predicted arrival delay of every flight with complete features, and what each feature adds to it.

    The model is the one at ``saved``, loaded by a new session and not fitted again.
    """
    model = load_scaled_linear(spark.newSession(), saved)
    return tuned_rows(flights, weather, holidays).select(
        *ID_COLUMNS, model.prediction().alias("predicted_arr_delay"), F.lit(model.intercept).alias("intercept"),
        model.contributions().alias("contributions"))


# Feature sets compared with each other, each on top of the one before.
HISTORY_FEATURES = history_names(BOOSTED.plan())
GROWING_SETS = {"short": ["fl_date_ordinal", "crs_elapsed_time", "distance"], "schedule": BASELINE_FEATURES,
                "history": [*BASELINE_FEATURES, *HISTORY_FEATURES],
                "full": list(dict.fromkeys([*BASELINE_FEATURES, *HISTORY_FEATURES, *BOOSTED.columns()]))}


def feature_set_comparison(spark: SparkSession, flights: DataFrame, weather: DataFrame, holidays: DataFrame,
                           out: str) -> DataFrame:
    """Least-squares fits on growing feature sets over the same rows, from one matrix of sums for each side."""
    share, cols = 0.8, GROWING_SETS["full"]
    rows = stored_features(flights, weather, holidays, features=BOOSTED, keep=["crs_arr_time"])
    rows = impute(rows, [LABEL], fitted_on=rows).na.drop(subset=[LABEL, *cols])
    rows = rows.withColumn("side", F.when(is_train(share), 0).otherwise(1))
    write(rows.select(*ID_COLUMNS, "split_u", F.when(F.col("side") == 0, "train").otherwise("test").alias("split")),
          os.path.join(out, "split"))
    scaled = rows.select("side", *zscores(rows.where("side = 0"), [*cols, LABEL]))
    sums = partials.sum_partials(scaled, partials.side_products_fn([*cols, LABEL], "side")).reshape(2, len(cols) + 2, -1)
    found = []
    for name, own in GROWING_SETS.items():
        at = np.array([0, *[1 + cols.index(c) for c in own]])
        beta = np.linalg.lstsq(sums[0][np.ix_(at, at)], sums[0][at, -1], rcond=1e-13)[0]
        scores = []
        for side in sums:
            n, total, squares = side[0, 0], side[0, -1], side[-1, -1]
            error = squares - 2 * beta @ side[at, -1] + beta @ side[np.ix_(at, at)] @ beta
            spread = squares - total ** 2 / n if n else 0.0
            scores.append(float(1 - error / spread) if spread > 1e-9 * n else None)
        found.append((name, len(own), int(sums[0][0, 0]), int(sums[1][0, 0]), *scores))
    schema = "feature_set string, n_features int, n_train bigint, n_test bigint, r2_train double, r2_test double"
    return write(spark.createDataFrame(found, schema), os.path.join(out, "metrics"))


def tuned_linear_model(spark: SparkSession, flights: DataFrame, weather: DataFrame, holidays: DataFrame,
                       out: str) -> DataFrame:
    """Linear features plus holiday and interaction terms; grid search on training rows; best refit scored on test."""
    share = TRAIN_SHARE
    rows = labelled(flights, weather, holidays, TUNED_LINEAR)
    cols = TUNED_LINEAR.columns()
    rows = rows.na.drop(subset=[LABEL, *cols])
    train = rows.where(is_train(share))
    means, stds = scaling(train, cols)
    scaled = train.select("split_u", LABEL, *scaled_columns(cols, means, stds)).withColumn(
        "fold", F.floor(F.col("split_u") / F.lit(share) * GRID_FOLDS).cast("int"))
    _, best, theta = grid_search_rows(spark, scaled, cols, out)
    model = ScaledLinearModel(float(theta[0][0]), tuple(cols), tuple(map(float, theta[0][1:])), means, stds)
    model.save(spark, os.path.join(out, "model"))
    test = write(rows.where(~is_train(share)).select(*ID_COLUMNS, LABEL, model.prediction().alias("prediction")),
                 os.path.join(out, "predictions"))
    test_score = metrics.regression_metrics(test, LABEL, "prediction").first()
    n_train = train.count()
    row = {"best_penalty": best[0], "best_alpha": best[1], "best_loss": best[2], "cv_mean_r2": best[3],
           "cv_mean_mae": best[4], "test_r2": test_score["r2"], "n_train": n_train, "n_test": test_score["n"]}
    return summary(spark, row, TUNED_SCHEMA, os.path.join(out, "metrics"))
