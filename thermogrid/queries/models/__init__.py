"""Queries that fit models of regional demand."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermogrid.models import regimes, regression
from thermogrid.operators import sensitivity, settled
from thermogrid.plans import reporting
from thermogrid.queries.shared import read_city_days, read_region_days
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_table

# Default train/test split: models are trained on earlier dates and tested from this date onward.
TEST_START = dt.date(2025, 1, 1)


def balance_point_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each region's balance point temperature and its heating and cooling slopes."""
    return sensitivity.find_best_balance_point(read_region_days(spark, tables_dir))


def weather_normalized_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each region's annual demand under normal weather conditions."""
    return sensitivity.normalize_for_weather(read_region_days(spark, tables_dir))


def robust_sensitivity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each region's heating and cooling sensitivity with a regression that is robust to outliers."""
    return regression.fit_robust_sensitivity(read_region_days(spark, tables_dir))


def city_load_shape_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group cities into four clusters by annual load shape."""
    return reporting.cluster_load_shapes(
        Lake.scratch(spark, "load_shapes"), read_city_days(spark, tables_dir)
    )


def day_ahead_demand_forecast(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = TEST_START
) -> DataFrame:
    """Forecast day-ahead regional demand on held-out dates using a saved model."""
    return reporting.backtest_forecast(
        Lake.scratch(spark, "forecast"), read_region_days(spark, tables_dir), cutoff
    )


def grid_stress_classifier(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = TEST_START
) -> DataFrame:
    """Predict the probability that a day is in its region's top demand decile from weather and calendar data only."""
    return reporting.backtest_stress(
        Lake.scratch(spark, "stress"), read_region_days(spark, tables_dir), cutoff
    )


def demand_regime_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the dates of any persistent changes in a region's demand level or temperature response."""
    return regimes.detect_regime_changes(
        regimes.homogenize_region_days(read_city_days(spark, tables_dir))
    )


def settled_regime_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect regime changes in the settled demand that grid operators published later."""
    tables = (
        read_table(spark, tables_dir, name)
        for name in ("settled_demand", "raw_weather", "region_map")
    )
    return regimes.detect_regime_changes(
        regimes.homogenize_region_days(settled.settled_city_days(*tables))
    )
