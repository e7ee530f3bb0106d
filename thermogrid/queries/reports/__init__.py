"""The eight standard reports, computed directly from the raw history or from the curated table."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import reports
from thermogrid.plans import loading, reporting
from thermogrid.queries.shared import read_city_days
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_history


def demand_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all city-days, highest demand first."""
    return reports.demand_ranking(read_city_days(spark, tables_dir))


def days_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all city-days with their temperature band, coldest first."""
    return reports.days_by_temperature(read_city_days(spark, tables_dir))


def city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each city's mean temperature, mean and peak demand, and coldest day."""
    return reports.city_profile(read_city_days(spark, tables_dir))


def extreme_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all hot or cold city-days, most recent first."""
    return reports.extreme_weather_days(read_city_days(spark, tables_dir))


def city_profile_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the city profile with values rounded for display."""
    return reports.city_profile_rounded(read_city_days(spark, tables_dir))


def seasonal_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean demand and temperature per city and season."""
    return reports.seasonal_demand(read_city_days(spark, tables_dir))


def top_extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 hot or cold city-days by demand."""
    return reports.top_extreme_days(read_city_days(spark, tables_dir))


def annual_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean demand and the number of observed days per city and year."""
    return reports.annual_demand(read_city_days(spark, tables_dir))


def analytics_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load city-days into a SQL table, write all eight reports from it and return their row counts."""
    lake = Lake.scratch(spark, "reports")
    loading.load_city_days(lake.curated, *read_history(spark, tables_dir))
    return reporting.run_reports(lake)
