"""Deduplicate hourly readings to one demand value per region and hour, and aggregate daily statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.exact import mean_half_even
from thermogrid.functions.parsing import label_day, parse_label_hour, parse_number
from thermogrid.operators.latest import latest_per_key

# The series type that marks a reading as demand, as opposed to a forecast or generation.
DEMAND_SERIES = "D"


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse the demand readings that have a region and a valid period. `demand_mwh` is null for invalid values."""
    period = F.col("period")
    parsed = readings.filter(F.col("series_type") == DEMAND_SERIES).select(
        "region_id",
        label_day(period).alias("date"),
        parse_label_hour(period).alias("hour"),
        "reading_id",
        parse_number(F.col("value")).alias("demand_mwh"),
    )
    return parsed.filter(F.col("region_id").isNotNull() & F.col("date").isNotNull())


def latest_per_hour(parsed_readings: DataFrame) -> DataFrame:
    """Keep the latest reading per region and hour. A correction supersedes earlier readings even if its value is null."""
    return latest_per_key(parsed_readings, ["date", "hour", "region_id"], "reading_id")


def hourly_demand(readings: DataFrame) -> DataFrame:
    """Return one row per region and hour that has a demand reading."""
    return latest_per_hour(parse_readings(readings))


def daily_statistics(demand_mwh: Column) -> list[Column]:
    """Return the daily aggregate expressions. A day with no values has a null mean, max and min, and 0 hours."""
    return [
        mean_half_even(demand_mwh, 2).alias("avg_demand_mwh"),
        F.max(demand_mwh).alias("max_demand_mwh"),
        F.min(demand_mwh).alias("min_demand_mwh"),
        F.count(demand_mwh).cast("int").alias("hours_collected"),
    ]


def daily_rollup(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("region_id", "date").agg(
        *daily_statistics(F.col("demand_mwh"))
    )
