"""Features and labels derived from daily temperatures, in degrees Fahrenheit.

The flags and bands intentionally use different thresholds: 32°F is a cold day but falls in the
`Cold` band, not `Freezing`, and the `Hot` band starts ten degrees below the hot-day threshold.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOT_DAY_F = 80.0
COLD_DAY_F = 32.0
BALANCE_F = 65.0

# Exclusive upper bound of each temperature band; all remaining temperatures are `Hot`.
BAND_UPPER_BOUNDS_F = {"Freezing": 32.0, "Cold": 50.0, "Mild": 70.0}

# Report labels for hot, cold and moderate days.
HOT_LABEL = "Hot (≥80°F)"
COLD_LABEL = "Cold (≤32°F)"
MODERATE_LABEL = "Moderate"


def is_hot(mean_f: Column, threshold_f: float = HOT_DAY_F) -> Column:
    return F.coalesce(mean_f >= threshold_f, F.lit(False))


def is_cold(mean_f: Column, threshold_f: float = COLD_DAY_F) -> Column:
    return F.coalesce(mean_f <= threshold_f, F.lit(False))


def daily_range(high_f: Column, low_f: Column) -> Column:
    """Return high minus low, rounded to two decimal places, or null if either is null."""
    return F.round(high_f - low_f, 2)


def band(mean_f: Column) -> Column:
    cases = [
        F.when(mean_f < upper_bound, name)
        for name, upper_bound in BAND_UPPER_BOUNDS_F.items()
    ]
    return F.coalesce(*cases, F.when(mean_f.isNotNull(), "Hot"))


def classify_band_from_total(total_f: Column, count: Column) -> Column:
    """Return the band of a mean from its decimal total and count. Avoids division so boundary values stay exact."""
    cases = [
        F.when(total_f < count * int(upper_bound), name)
        for name, upper_bound in BAND_UPPER_BOUNDS_F.items()
    ]
    return F.coalesce(*cases, F.when(total_f.isNotNull(), "Hot"))


def extreme_label(hot: Column, cold: Column) -> Column:
    return F.when(hot, HOT_LABEL).when(cold, COLD_LABEL).otherwise(MODERATE_LABEL)


def classify_day(mean_f: Column) -> Column:
    """Classify a day as `hot`, `cold` or `moderate` by its mean temperature."""
    return (
        F.when(is_hot(mean_f), "hot")
        .when(is_cold(mean_f), "cold")
        .otherwise("moderate")
    )


def heating_degrees(temp_f: Column, balance_f: Column | float = BALANCE_F) -> Column:
    """Return heating degree days: degrees below the balance point, floored at 0."""
    return F.greatest(balance_f - temp_f, F.lit(0.0))


def cooling_degrees(temp_f: Column, balance_f: Column | float = BALANCE_F) -> Column:
    """Return cooling degree days: degrees above the balance point, floored at 0."""
    return F.greatest(temp_f - balance_f, F.lit(0.0))
