"""Rollups and analyses of the hourly demand feed."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import hourly, readings, settled, sites
from thermogrid.queries.shared import read_hours
from thermogrid.sources.schemas import ENERGY, VALUE_SCHEMAS
from thermogrid.sources.tables import read_table


def daily_demand_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean, peak and minimum demand and the hour count per region and day."""
    return readings.daily_rollup(read_hours(spark, tables_dir))


def region_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan out each region's daily statistics to all of its cities."""
    city_demand = sites.fan_out(
        daily_demand_rollup(spark, tables_dir),
        read_table(spark, tables_dir, "region_map"),
    )
    return city_demand.select("city", "date", *VALUE_SCHEMAS[ENERGY])


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each region's hourly load profile for weekdays and weekends."""
    return hourly.load_profile(read_hours(spark, tables_dir))


def load_shape_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each region's hourly demand and peak hour across freezing, cold, mild and hot days."""
    tables = (
        read_table(spark, tables_dir, name)
        for name in ("settled_demand", "raw_weather", "region_map")
    )
    return settled.load_shape_by_temperature(*tables)


def daily_peak_and_ramp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak hour, load factor and maximum upward ramp for each region-day."""
    return hourly.peaks_and_ramps(read_hours(spark, tables_dir))


def load_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each region's load duration curve: the demand reached in 5%, 10%, etc. of hours."""
    return hourly.load_duration(read_hours(spark, tables_dir))


def coincident_peak_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the daily system-wide peak hour and each region's share of demand in that hour."""
    return hourly.coincident_peak_shares(read_hours(spark, tables_dir))


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the missing hours in each region's time series, interpolating short gaps."""
    return hourly.interpolate_gaps(read_hours(spark, tables_dir))


def hourly_demand_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect corrupt hourly readings that a daily mean would mask."""
    return hourly.detect_outliers(read_hours(spark, tables_dir))
