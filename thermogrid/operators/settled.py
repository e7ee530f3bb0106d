"""Analyses of settled demand, which grid operators report retrospectively, and how it compares with ingested demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import temperature
from thermogrid.functions.exact import DECIMAL
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators import city_days
from thermogrid.operators.latest import latest_per_key

REGION_DAY_KEY = ["region_id", "date"]


def get_latest_statements(settled: DataFrame) -> DataFrame:
    """Return the latest settlement statement for each region and date."""
    return latest_per_key(
        settled.filter(F.col("region_id").isNotNull()), REGION_DAY_KEY, "record_id"
    )


def observed_city_days(
    weather: DataFrame, region_map: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest mean temperature and the region for each mapped city-day, dropping implausible values."""
    observed = city_days.get_latest_records(weather).filter(
        limits.plausible_temperature(F.col("temp_mean_f"))
    )
    return observed.join(region_map, "city").select(
        "city", *REGION_DAY_KEY, "temp_mean_f"
    )


def settled_city_days(
    settled: DataFrame,
    weather: DataFrame,
    region_map: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join observed city-days to their region's plausible settled demand instead of the ingested demand."""
    statements = get_latest_statements(settled).filter(
        limits.plausible_demand(F.col("avg_demand_mwh"))
    )
    observed = observed_city_days(weather, region_map, limits)
    return observed.join(
        statements.select(*REGION_DAY_KEY, "avg_demand_mwh"), REGION_DAY_KEY
    )


def load_shape_by_temperature(
    settled: DataFrame,
    weather: DataFrame,
    region_map: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute mean demand, mean ratio to the daily mean and daily peak count per region, temperature band and hour.

    A day is included if its latest statement has plausible demand for every hour and at least one city in the
    region was observed. The band uses the cities' exact mean temperature. Tied peaks resolve to the earliest hour.
    """
    hourly = F.col("hourly_mwh")
    is_complete = (F.size(hourly) == limits.full_day_hours) & F.forall(
        hourly, lambda mwh: limits.plausible_demand(mwh)
    )
    band = temperature.classify_band_from_total(
        F.sum(F.col("temp_mean_f").cast(DECIMAL)), F.count("*")
    )
    bands = (
        observed_city_days(weather, region_map, limits)
        .groupBy(*REGION_DAY_KEY)
        .agg(band.alias("temp_band"))
    )
    region_days = (
        get_latest_statements(settled).filter(is_complete).join(bands, REGION_DAY_KEY)
    )
    region_days = region_days.withColumns(
        {
            "day_mwh": F.aggregate(hourly, F.lit(0.0), lambda acc, mwh: acc + mwh)
            / limits.full_day_hours,
            "peak_hour": F.array_position(hourly, F.array_max(hourly)) - 1,
        }
    )
    region_hours = region_days.select(
        "*", F.posexplode(hourly).alias("hour_of_day", "mwh")
    )
    return region_hours.groupBy("region_id", "temp_band", "hour_of_day").agg(
        F.count("*").alias("days"),
        F.avg("mwh").alias("mean_mwh"),
        F.avg(F.col("mwh") / F.col("day_mwh")).alias("load_index"),
        F.count_if(F.col("hour_of_day") == F.col("peak_hour")).alias("peak_days"),
    )
