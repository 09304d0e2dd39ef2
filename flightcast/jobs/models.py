"""Model jobs: each reads the tables under ``folder``, writes its artifacts below the session's
work folder and returns its summary table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightcast.config import list_folder, work_dir
from flightcast.operators import linear
from flightcast.plans import boosted, models
from flightcast.sources.tables import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of the arrival delay on four schedule features, with intercept."""
    (flights,) = _t(spark, folder, "flights")
    return models.ols_terms(spark, flights)


def regularized_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net fit (alpha 0.001, l1 share 0.15) on standardized schedule features."""
    (flights,) = _t(spark, folder, "flights")
    return models.penalized_terms(spark, flights, linear.LinearSpec(linear.SQUARED, 0.001, 0.15))


def robust_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Huber-loss fit (epsilon 0.1, L2 alpha 0.0001) on standardized schedule features."""
    (flights,) = _t(spark, folder, "flights")
    return models.penalized_terms(spark, flights, linear.LinearSpec(linear.HUBER, 0.0001, 0.0, 0.1))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated grid over penalty, strength and loss of the schedule-feature linear model."""
    (flights,) = _t(spark, folder, "flights")
    return models.grid_search(spark, flights, work_dir(spark, "grid_search"))


def baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline least-squares delay model on the default schedule columns."""
    (flights,) = _t(spark, folder, "flights")
    return models.baseline_model(spark, flights, work_dir(spark, "baseline_model"))


def linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares delay model on thirty-day history, month and weather features."""
    flights, weather = _t(spark, folder, "flights", "weather")
    return models.linear_model(spark, flights, weather, work_dir(spark, "linear_model"))


def tuned_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-searched linear delay model with holiday and interaction features."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return models.tuned_linear_model(spark, flights, weather, holidays, work_dir(spark, "tuned_linear_model"))


def boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree arrival-delay regression on the full feature table."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return boosted.boosted_model(spark, flights, weather, holidays, work_dir(spark, "boosted_model"))


def delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree late-arrival classifier on the full feature table."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return boosted.delay_classifier(spark, flights, weather, holidays, work_dir(spark, "delay_classifier"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error per boosting round and the chosen round."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return boosted.early_stopping(spark, flights, weather, holidays)


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Validation R² of one-at-a-time changes to the boosted-tree settings."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return boosted.parameter_sweep(spark, flights, weather, holidays)


def score_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay forecasts for every scheduled flight."""
    flights, schedule, holidays = _t(spark, folder, "flights", "flights_test", "holidays")
    return boosted.score_schedule(spark, flights, schedule, holidays, work_dir(spark, "score_schedule"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the saved and the reloaded schedule model, side by side."""
    flights, schedule, holidays = _t(spark, folder, "flights", "flights_test", "holidays")
    return boosted.model_roundtrip(spark, flights, schedule, holidays, work_dir(spark, "model_roundtrip"))


def backtest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the week-ahead delay forecast in each quarter of 2019."""
    flights, holidays = _t(spark, folder, "flights", "holidays")
    return boosted.backtest_forecast(spark, flights, holidays, work_dir(spark, "backtest_forecast"))


def explain_tuned_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the saved tuned linear model with each feature's contribution; trains it if none is saved."""
    saved = os.path.join(work_dir(spark, "tuned_linear_model"), "model")
    if not list_folder(spark, saved):
        tuned_linear_model(spark, folder)
    return models.explain_tuned_model(spark, *_t(spark, folder, "flights", "weather", "holidays"), saved)


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Linear delay models on growing feature sets, from three schedule columns to all features."""
    flights, weather, holidays = _t(spark, folder, "flights", "weather", "holidays")
    return models.feature_set_comparison(spark, flights, weather, holidays, work_dir(spark, "feature_set_comparison"))
