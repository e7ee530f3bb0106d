"""Queries for demand baselines, extreme weather and temperature sensitivity by city and region."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import (
    baselines,
    city_days,
    events,
    sensitivity,
    sketches,
    spells,
    temperature_fill,
)
from thermogrid.plans import reporting
from thermogrid.queries.shared import read_city_days, read_region_days
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_history, read_table


def region_day_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per region and day, so demand shared by cities is not double-counted."""
    return read_region_days(spark, tables_dir)


def monthly_demand_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute baseline demand and its spread per city and calendar month."""
    return baselines.monthly_baselines(read_city_days(spark, tables_dir))


def january_july_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare January with July for each city."""
    return baselines.january_july_contrast(read_city_days(spark, tables_dir))


def demand_spikes_vs_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days with unusually high demand for the season and flag whether the temperature was also anomalous."""
    return baselines.detect_demand_spikes(read_city_days(spark, tables_dir))


def heat_waves_cold_snaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of three or more consecutive hot or cold days for each city."""
    return spells.heat_waves_and_cold_snaps(read_city_days(spark, tables_dir))


def extreme_day_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the demand uplift on hot and cold days relative to moderate days in the same season."""
    return baselines.extreme_day_uplift(read_city_days(spark, tables_dir))


def temperature_demand_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate demand with temperature at lags of zero to three days."""
    return baselines.lagged_correlation(read_city_days(spark, tables_dir))


def year_over_year_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each city's demand and temperature with the same days of the previous year."""
    return baselines.year_over_year(read_city_days(spark, tables_dir))


def rolling_demand_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each city-day with its trailing four-week baseline and flag record demand."""
    return baselines.rolling_baseline(read_city_days(spark, tables_dir))


def regional_temperature_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each region's change in demand per 10°F, separately for heating and cooling."""
    return sensitivity.regional_sensitivity(read_region_days(spark, tables_dir))


def heating_cooling_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each region's yearly trend in degree days and demand per degree."""
    return sensitivity.yearly_trend(read_region_days(spark, tables_dir))


def temperature_response_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean and 95th-percentile demand per region and 5°F temperature bin."""
    return sensitivity.response_curve(read_city_days(spark, tables_dir))


def missing_temperature_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing or invalid city-day temperatures from the nearest city with an observation."""
    weather = read_table(spark, tables_dir, "raw_weather")
    city_list = read_table(spark, tables_dir, "city_list")
    return temperature_fill.fill_missing_temperatures(weather, city_list)


def extreme_weather_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group hot and cold days into events spanning neighbouring locations and dates."""
    weather = read_table(spark, tables_dir, "raw_weather")
    city_list = read_table(spark, tables_dir, "city_list")
    return events.detect_weather_events(weather, city_list)


def approx_monthly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate monthly temperature and demand percentiles across all cities."""
    return sketches.monthly_percentiles(read_city_days(spark, tables_dir))


def approx_reporting_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct city and city-day counts per source by month, by year and overall."""
    records = city_days.union_datasets(*read_history(spark, tables_dir))
    return reporting.report_coverage(Lake.scratch(spark, "coverage"), records)
