"""Per-city streaks of consecutive hot, cold or moderate days."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from thermogrid.functions import temperature
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators.latest import latest_per_key


def _group_by_streak(
    segments: DataFrame, end_date: Column, length: Column, *extra_keys: Column
) -> GroupedData:
    """Group contiguous date segments by city and kind (gaps and islands).

    Within a streak, the end date minus the running total of days is constant and serves as the streak ID.
    """
    running_window = (
        Window.partitionBy("city", "kind")
        .orderBy(end_date)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    streak_id = F.unix_date(end_date) - F.sum(length).over(running_window)
    return segments.withColumn("streak", streak_id).groupBy(
        "city", "kind", "streak", *extra_keys
    )


def heat_waves_and_cold_snaps(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find hot or cold streaks of at least `min_days`, with their demand statistics. A missing date ends a streak."""
    temp = F.col("temp_mean_f")
    demand = F.col("avg_demand_mwh")
    extreme_days = days.withColumn("kind", temperature.classify_day(temp)).filter(
        F.col("kind") != "moderate"
    )
    streaks = _group_by_streak(extreme_days, F.col("date"), F.lit(1)).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.when(F.col("kind") == "hot", F.max(temp))
        .otherwise(F.min(temp))
        .alias("extreme_temp_f"),
        F.avg(demand).alias("mean_demand_mwh"),
        F.max(demand).alias("peak_demand_mwh"),
        F.min_by("date", F.struct(-demand, "date")).alias("peak_date"),
    )
    measures = (
        "days",
        "extreme_temp_f",
        "mean_demand_mwh",
        "peak_demand_mwh",
        "peak_date",
    )
    return streaks.filter(F.col("days") >= min_days).select(
        "city", "start_date", "end_date", "kind", *measures
    )


def to_daily_segments(
    weather_days: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Convert each city-day to a one-day streak segment. `kind` is null without a plausible mean temperature."""
    temp = F.col("temp_mean_f")
    kind = F.when(limits.plausible_temperature(temp), temperature.classify_day(temp))
    return weather_days.select(
        "city",
        kind.alias("kind"),
        F.col("date").alias("end_date"),
        F.lit(1).alias("days"),
    )


def revised_pieces(pieces: DataFrame, days: DataFrame) -> DataFrame:
    """Upsert `days`, the output of `to_daily_segments`, into the existing streak segments.

    Only segments containing an updated date are exploded into days. Segments are split at year
    boundaries so that each year can be updated independently.
    """
    end_date = F.col("end_date")
    length = F.col("days")
    has_update = F.col("holds")
    # A city has at most two rows per date, and all the steps below share one shuffle by city.
    versions = pieces.withColumn("version", F.lit(0)).unionByName(
        days.withColumn("version", F.lit(1))
    )
    last_update = F.max(F.when(F.col("version") == 1, end_date)).over(
        Window.partitionBy("city").orderBy(end_date)
    )
    flagged = versions.withColumn("holds", F.datediff(end_date, last_update) < length)
    split = flagged.withColumn(
        "back",
        F.explode(F.sequence(F.lit(0), F.when(has_update, length - 1).otherwise(0))),
    )
    split = split.withColumns(
        {
            "end_date": F.date_sub(end_date, "back"),
            "days": F.when(has_update, 1).otherwise(length),
        }
    )
    segments = latest_per_key(split, ["city", "end_date"], "version")
    return _merge_adjacent_segments(segments, F.year(end_date)).select(*pieces.columns)


def _merge_adjacent_segments(pieces: DataFrame, *extra_keys: Column) -> DataFrame:
    return _group_by_streak(pieces, F.col("end_date"), F.col("days"), *extra_keys).agg(
        F.max("end_date").alias("end_date"), F.sum("days").cast("int").alias("days")
    )


def compute_streak_states(pieces: DataFrame) -> DataFrame:
    """Merge adjacent segments and return each city's current streak and longest hot and cold streaks.

    `last_date` is null for a city with no plausible observations.
    """
    streaks = _merge_adjacent_segments(pieces.repartition("city"))
    valid_end_date = F.when(F.col("kind").isNotNull(), F.col("end_date"))

    def get_longest_streak(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("days")).otherwise(0)).alias(
            f"longest_{kind}_days"
        )

    return streaks.groupBy("city").agg(
        F.max(valid_end_date).alias("last_date"),
        F.max_by("kind", valid_end_date).alias("current_kind"),
        F.max_by("days", valid_end_date).alias("current_days"),
        get_longest_streak("hot"),
        get_longest_streak("cold"),
    )
