"""The eight standard reports on city-days.

Cities in a region share the same demand, so ties are common. Every sort uses the result's key as a
tiebreaker, which makes the order deterministic and lets Spark split equal values across partitions.

The `SUMMARY_REPORTS` can share one scan: with `condensed=True`, they take the pre-aggregated
output of `season_totals` instead of daily rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import dates, temperature
from thermogrid.functions.exact import Subtotals, mean_half_up

_TEMP = Subtotals("temp_mean_f")
_DEMAND = Subtotals("avg_demand_mwh")


def extreme_days(days: DataFrame) -> DataFrame:
    return days.filter(F.col("is_hot_day") | F.col("is_cold_day"))


def demand_ranking(days: DataFrame) -> DataFrame:
    """Return all city-days, sorted by descending demand."""
    ranking = days.select(
        "city", "date", "temp_mean_f", "avg_demand_mwh", "temp_range_f"
    )
    return ranking.orderBy(F.desc("avg_demand_mwh"), "city", "date")


def days_by_temperature(days: DataFrame) -> DataFrame:
    """Return all city-days with their temperature band, coldest first."""
    category = temperature.band(F.col("temp_mean_f")).alias("temp_category")
    return days.select(
        "city", "date", "temp_mean_f", "avg_demand_mwh", category
    ).orderBy("temp_mean_f", "city", "date")


def season_totals(days: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per city, year and season, with the group's earliest date as `date`."""
    date = F.col("date")
    return days.groupBy(
        "city",
        dates.format_year(date).alias("year"),
        dates.season(date).alias("season"),
    ).agg(
        F.min(date).alias("date"),
        F.count("*").alias("days"),
        F.max("avg_demand_mwh").alias("peak_demand"),
        F.min("temp_mean_f").alias("coldest_day"),
        *_TEMP.sums(),
        *_DEMAND.sums(),
    )


def _measure_aggregates(
    condensed: bool,
) -> tuple[Column, Column | Subtotals, Column | Subtotals]:
    """Return the day count aggregate and the temperature and demand inputs to average."""
    if condensed:
        return F.sum("days"), _TEMP, _DEMAND
    return F.count("*"), F.col("temp_mean_f"), F.col("avg_demand_mwh")


def aggregate_by_city(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Compute the per-city aggregates used by both city profile reports."""
    day_count, temp, demand = _measure_aggregates(condensed)
    return days.groupBy("city").agg(
        day_count.alias("days"),
        (temp.mean() if condensed else F.avg(temp)).alias("avg_temp"),
        (demand.mean() if condensed else F.avg(demand)).alias("avg_demand"),
        F.max("peak_demand" if condensed else demand).alias("peak_demand"),
        F.min("coldest_day" if condensed else temp).alias("coldest_day"),
        mean_half_up(temp, 1).alias("rounded_temp"),
        mean_half_up(demand, 0).alias("rounded_demand"),
    )


def city_summary(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Return each city's day count, mean and minimum daily temperature, and mean and peak daily demand."""
    return aggregate_by_city(days, condensed).drop("rounded_temp", "rounded_demand")


def city_profile(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Return the city summaries, sorted by descending mean demand."""
    return (
        city_summary(days, condensed).drop("days").orderBy(F.desc("avg_demand"), "city")
    )


def extreme_weather_days(days: DataFrame) -> DataFrame:
    """Return all hot or cold city-days, most recent first."""
    extremes = extreme_days(days).select(
        "city",
        "date",
        "temp_mean_f",
        "temp_range_f",
        "precipitation_mm",
        "windspeed_max_kmh",
        "avg_demand_mwh",
    )
    return extremes.orderBy(F.desc("date"), "city")


def city_profile_rounded(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Return `city_profile` rounded for display: temperatures to one decimal place, demand to whole numbers."""
    profile = aggregate_by_city(days, condensed).select(
        "city",
        F.col("rounded_temp").alias("avg_temp_f"),
        F.col("rounded_demand").alias("avg_demand_mwh"),
        F.round("peak_demand", 0).alias("peak_demand_mwh"),
        F.round("coldest_day", 1).alias("coldest_day_f"),
    )
    return profile.orderBy(F.desc("avg_demand_mwh"), "city")


def seasonal_demand(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Average demand and temperature per city and season across all years, sorted by city and descending demand."""
    _, temp, demand = _measure_aggregates(condensed)
    seasonal_stats = days.groupBy(
        "city", dates.season(F.col("date")).alias("season")
    ).agg(
        mean_half_up(demand, 0).alias("avg_demand_mwh"),
        mean_half_up(temp, 1).alias("avg_temp_f"),
    )
    return seasonal_stats.orderBy("city", F.desc("avg_demand_mwh"), "season")


def top_extreme_days(days: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` hot or cold city-days by demand."""
    category = temperature.extreme_label(
        F.col("is_hot_day"), F.col("is_cold_day")
    ).alias("temp_category")
    extremes = extreme_days(days).select(
        "city", "date", "temp_mean_f", "temp_range_f", "avg_demand_mwh", category
    )
    return extremes.orderBy(F.desc("avg_demand_mwh"), "city", "date").limit(limit)


def annual_demand(days: DataFrame, condensed: bool = False) -> DataFrame:
    """Return the mean demand and the number of days with data per city and year."""
    day_count, _, demand = _measure_aggregates(condensed)
    annual_stats = days.groupBy(
        "city", dates.format_year(F.col("date")).alias("year")
    ).agg(
        mean_half_up(demand, 0).alias("avg_annual_demand_mwh"),
        day_count.alias("days_with_data"),
    )
    return annual_stats.orderBy("city", "year")


STANDARD_REPORTS: tuple[Callable[[DataFrame], DataFrame], ...] = (
    demand_ranking,
    days_by_temperature,
    city_profile,
    extreme_weather_days,
    city_profile_rounded,
    seasonal_demand,
    top_extreme_days,
    annual_demand,
)

# Standard reports that sort individual city-day rows.
DETAIL_REPORTS = (demand_ranking, days_by_temperature, extreme_weather_days)

# Standard reports that aggregate by city.
SUMMARY_REPORTS = (city_profile, city_profile_rounded, seasonal_demand, annual_demand)
