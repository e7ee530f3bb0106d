"""Queries that run each streaming job over its full input in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.queries.shared import CORE_COLUMNS
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import FEATURE_SCHEMA
from thermogrid.sources.tables import read_table
from thermogrid.streaming.demand import DailyDemand
from thermogrid.streaming.health import RunHealth
from thermogrid.streaming.matching import RecordMatcher, union_valid_records
from thermogrid.streaming.replay import split_by_timestamp, stream_table
from thermogrid.streaming.streaks import CityStreaks
from thermogrid.streaming.weather import CurrentWeather


def stream_weather_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a current weather table, replacing older responses with revised ones."""
    job = CurrentWeather(Lake.scratch(spark, "weather_stream"))
    return job.run(stream_table(spark, tables_dir, "weather_payloads"))


def stream_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily demand statistics, handling late, duplicate and corrected readings."""
    job = DailyDemand(Lake.scratch(spark, "demand_stream"))
    return job.run(stream_table(spark, tables_dir, "demand_readings"))


def stream_city_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join streaming weather and demand records that arrive up to two days apart."""
    weather = stream_table(spark, tables_dir, "raw_weather")
    energy = stream_table(spark, tables_dir, "raw_energy")
    return RecordMatcher(Lake.scratch(spark, "matching_stream")).run(
        union_valid_records(weather, energy)
    )


def stream_extreme_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each city's current streak and longest hot and cold streaks, correcting them as late data arrives."""
    job = CityStreaks(Lake.scratch(spark, "streak_stream"))
    return job.run(stream_table(spark, tables_dir, "raw_weather"))


def stream_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain up-to-date run statuses and alerts per run date."""
    job = RunHealth(Lake.scratch(spark, "health_stream"))
    return job.run(stream_table(spark, tables_dir, "source_outcomes"))
