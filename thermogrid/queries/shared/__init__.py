"""Input helpers shared by the query packages."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import city_days, readings
from thermogrid.sources import raw_files
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_history, read_table

CORE_COLUMNS = ("city", "date", "region_id", "temp_mean_f", "avg_demand_mwh")


def read_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_days.city_days(*read_history(spark, tables_dir))


def read_region_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_days.region_days(read_city_days(spark, tables_dir))


def read_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.hourly_demand(read_table(spark, tables_dir, "demand_readings"))


def lake_from_archive(
    spark: SparkSession,
    tables_dir: str,
    purpose: str,
    start: dt.date = dt.date.min,
    end: dt.date = dt.date.max,
) -> Lake:
    """Create a scratch lake and restore the archived raw files with partition dates from `start` to `end`."""
    lake = Lake.scratch(spark, purpose)
    lake.raw.restore(
        raw_files.filter_by_folder_date(
            read_table(spark, tables_dir, "raw_files"), start, end
        )
    )
    return lake
