"""Imputation of missing temperatures from the nearest city with an observation on the same date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators.city_days import get_latest_records
from thermogrid.operators.inventory import collect_distinct_dates
from thermogrid.operators.nearest import PLACES_PER_CELL, NeighbourSearch
from thermogrid.sources.workspace import checkpoint

MAX_DONOR_KM = 300.0
SHORTLIST_SIZE = 8


def fill_missing_temperatures(
    weather: DataFrame,
    city_list: DataFrame,
    max_km: float = MAX_DONOR_KM,
    limits: ValidationLimits = DEFAULT_LIMITS,
    shortlist: int = SHORTLIST_SIZE,
    places_per_cell: int = PLACES_PER_CELL,
) -> DataFrame:
    """Return the nearest donor within `max_km`, if any, for each listed city-day without a plausible mean temperature.

    Coordinates are static, so each city's nearest neighbours are computed once for all dates, and they
    cover nearly every gap. The remaining gaps fall back to a full search of that date's donors.
    `shortlist` and `places_per_cell` therefore affect performance but not the result.
    """
    search = NeighbourSearch(max_km).fitted_to(city_list, places_per_cell)
    days = get_latest_records(weather)
    is_valid = F.coalesce(
        limits.plausible_temperature(F.col("temp_mean_f")), F.lit(False)
    )
    gaps = days.filter(~is_valid).select("date", "city")

    # Each city is within range of itself, so the inner join drops no listed city.
    candidates = gaps.join(search.nearest(city_list, city_list, shortlist), "city")
    imputed = checkpoint(_find_nearest_donor(candidates, days.filter(is_valid)))

    needs_full_search = F.col("donor_city").isNull() & (F.col("asked") == shortlist)
    if gap_dates := collect_distinct_dates(imputed.filter(needs_full_search), "date"):
        unmatched = imputed.filter(needs_full_search).select("date", "city")
        donors = get_latest_records(
            weather.filter(F.col("date").isin([str(day) for day in gap_dates]))
        ).filter(is_valid)
        matches = search.nearest(
            unmatched.join(city_list, "city"),
            donors.join(city_list, "city"),
            1,
            by=["date"],
        )
        fallback_imputed = _find_nearest_donor(
            unmatched.join(matches, ["date", "city"], "left"), donors
        )
        imputed = imputed.filter(~needs_full_search).unionByName(fallback_imputed)
    return imputed.drop("asked")


def _find_nearest_donor(neighbours: DataFrame, donors: DataFrame) -> DataFrame:
    """Select each gap's nearest neighbour with a temperature on that date. `asked` counts the candidates checked."""
    donor_temps = donors.select("date", F.col("city").alias("neighbour"), "temp_mean_f")
    donor_rank = F.when(F.col("temp_mean_f").isNotNull(), F.col("rank"))
    return (
        neighbours.join(donor_temps.hint("merge"), ["date", "neighbour"], "left")
        .groupBy("city", "date")
        .agg(
            F.min_by("neighbour", donor_rank).alias("donor_city"),
            F.min_by("distance_km", donor_rank).alias("distance_km"),
            F.min_by("temp_mean_f", donor_rank).alias("filled_temp_f"),
            F.count("*").alias("asked"),
        )
    )
