"""Hourly demand analyses. Each takes the output of `readings.hourly_demand`: one row per region, date and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.functions.exact import sum_error_bound, sum_with_zero_tolerance
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits

# Gaps are exploded in buckets of this size so that an outlier year cannot create a huge array.
_HOURS_PER_BUCKET = 10_000


def _filter_measured_hours(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.filter(F.col("demand_mwh").isNotNull()).select(
        "region_id", "date", "hour", "demand_mwh"
    )


def _with_previous_reading(hourly_df: DataFrame) -> DataFrame:
    """Return measured hours with `hour_no` (hours since the epoch) and the lagged hour and demand as `previous_*`."""
    region_window = Window.partitionBy("region_id").orderBy("hour_no")
    lag_columns = {
        "previous_no": F.lag("hour_no").over(region_window),
        "previous_mwh": F.lag("demand_mwh").over(region_window),
    }
    return (
        _filter_measured_hours(hourly_df)
        .withColumn("hour_no", F.unix_date("date") * 24 + F.col("hour"))
        .withColumns(lag_columns)
    )


def _format_period(day: Column, hour: Column) -> Column:
    return F.format_string("%sT%02d", day.cast("string"), hour).alias("period")


def _earliest_peak_hour(measure: Column) -> Column:
    return F.min_by("hour", F.when(measure.isNotNull(), F.struct(-measure, "hour")))


def load_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute each region's load profile by hour of day, separately for weekdays and weekends."""
    measured = _filter_measured_hours(hourly_df)
    day_type = (
        F.when(dates.is_weekend(F.col("date")), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    profile = measured.groupBy(
        "region_id", day_type, F.col("hour").alias("hour_of_day")
    ).agg(
        F.count("*").alias("readings"),
        F.avg("demand_mwh").alias("mean_mwh"),
        F.max("demand_mwh").alias("max_mwh"),
    )
    region_means = measured.groupBy("region_id").agg(
        (sum_with_zero_tolerance(F.col("demand_mwh")) / F.count("*")).alias(
            "overall_mwh"
        )
    )
    indexed = profile.join(region_means, "region_id").withColumn(
        "load_index", F.try_divide("mean_mwh", "overall_mwh")
    )
    return indexed.drop("overall_mwh")


def peaks_and_ramps(hourly_df: DataFrame) -> DataFrame:
    """Compute the peak demand, load factor and maximum hour-over-hour ramp per region and day."""
    demand = F.col("demand_mwh")
    # Round off floating-point error in the difference so that equal ramps tie.
    ramp = F.when(
        F.col("previous_no") == F.col("hour_no") - 1,
        F.round(demand - F.col("previous_mwh"), 8),
    )
    return (
        _with_previous_reading(hourly_df)
        .withColumn("ramp", ramp)
        .groupBy("region_id", "date")
        .agg(
            F.count("*").cast("int").alias("hours"),
            F.max(demand).alias("peak_mwh"),
            _earliest_peak_hour(demand).alias("peak_hour"),
            F.when(F.max(demand) > 0, F.try_divide(F.avg(demand), F.max(demand))).alias(
                "load_factor"
            ),
            F.max("ramp").alias("max_ramp_mwh"),
            _earliest_peak_hour(F.col("ramp")).alias("ramp_hour"),
        )
    )


def load_duration(hourly_df: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute each region's load duration curve in steps of `step_pct` percent.

    Each point is the demand met or exceeded in at least that percentage of hours.
    A steeper initial drop means more capacity is needed for only a few peak hours.
    """
    region_window = Window.partitionBy("region_id")
    ranked = _filter_measured_hours(hourly_df).withColumns(
        {
            "rank": F.row_number()
            .over(region_window.orderBy(F.desc("demand_mwh")))
            .cast("long"),
            "hours": F.count("*").over(region_window),
            "peak_mwh": F.max("demand_mwh").over(region_window),
        }
    )
    # Each row covers the steps between the previous row's cumulative share of hours and its own.
    previous_step, current_step = (
        F.floor(100 * rank / (step_pct * F.col("hours")))
        for rank in (F.col("rank") - 1, F.col("rank"))
    )
    curve_points = ranked.filter(previous_step < current_step).withColumn(
        "step", F.explode(F.sequence(previous_step + 1, current_step))
    )
    return curve_points.select(
        "region_id",
        (F.col("step") * step_pct).cast("int").alias("pct_of_hours"),
        "demand_mwh",
        F.when(F.col("peak_mwh") > 0, F.col("demand_mwh") / F.col("peak_mwh")).alias(
            "share_of_peak"
        ),
    )


def coincident_peak_shares(hourly_df: DataFrame) -> DataFrame:
    """Find each day's system-wide peak hour and each region's share of demand in that hour."""
    measured = _filter_measured_hours(hourly_df)
    demand = F.col("demand_mwh")
    system_totals = measured.groupBy("date", "hour").agg(
        sum_with_zero_tolerance(demand).alias("total"),
        sum_error_bound(demand).alias("noise"),
    )
    # Treat hours as tied if their totals differ by no more than the floating-point summation error.
    total = F.col("total")
    error_bound = F.col("noise")
    peak_lower_bound = F.max(total - error_bound).over(Window.partitionBy("date"))
    peak_candidates = system_totals.withColumn(
        "is_peak", total + error_bound >= peak_lower_bound
    ).filter("is_peak")
    peaks = peak_candidates.groupBy("date").agg(
        F.min("hour").alias("peak_hour"), F.min_by(total, "hour").alias("system_mwh")
    )
    demand_at_peak = F.max(F.when(F.col("hour") == F.col("peak_hour"), demand))
    # `peaks` has one row per calendar day, so it is small enough to broadcast.
    shares = (
        measured.join(F.broadcast(peaks), "date")
        .groupBy("date", "region_id", "peak_hour", "system_mwh")
        .agg(
            demand_at_peak.alias("demand_mwh"),
            F.try_divide(demand_at_peak, "system_mwh").alias("share"),
            F.max(demand).alias("own_peak_mwh"),
        )
    )
    return shares.filter(F.col("demand_mwh").isNotNull())


def interpolate_gaps(hourly_df: DataFrame, max_filled_hours: int = 6) -> DataFrame:
    """Return the missing hours within each region's series, linearly interpolating gaps up to `max_filled_hours`."""
    previous_hour, next_hour, missing_hour, bucket_start = map(
        F.col, ("previous_no", "hour_no", "missing_no", "stretch")
    )
    missing_df = (
        _with_previous_reading(hourly_df)
        .filter(next_hour - previous_hour > 1)
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(previous_hour + 1, next_hour - 1, F.lit(_HOURS_PER_BUCKET))
            ),
        )
        .withColumn(
            "missing_no",
            F.explode(
                F.sequence(
                    bucket_start,
                    F.least(bucket_start + _HOURS_PER_BUCKET, next_hour) - 1,
                )
            ),
        )
    )
    gap_hours = next_hour - previous_hour - 1
    demand_delta = F.col("demand_mwh") - F.col("previous_mwh")
    interpolated = F.col("previous_mwh") + demand_delta * (
        missing_hour - previous_hour
    ) / (next_hour - previous_hour)
    return missing_df.select(
        "region_id",
        _format_period(
            F.date_from_unix_date(F.floor(missing_hour / 24).cast("int")),
            F.pmod(missing_hour, F.lit(24)),
        ),
        gap_hours.alias("gap_hours"),
        F.when(gap_hours <= max_filled_hours, interpolated).alias("filled_mwh"),
    )


def detect_outliers(
    hourly_df: DataFrame,
    max_deviations: float = 8.0,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return readings that are out of range or too far from the median for their region and hour of day.

    The threshold is `max_deviations` times the median absolute deviation (MAD).
    """
    demand = F.col("demand_mwh")
    region_hour_window = Window.partitionBy("region_id", "hour")
    deviation = F.abs(demand - F.col("median_mwh"))
    scored = (
        _filter_measured_hours(hourly_df)
        .withColumn("median_mwh", F.median(demand).over(region_hour_window))
        .withColumn("mad_mwh", F.median(deviation).over(region_hour_window))
    )
    exceeds_threshold = (F.col("mad_mwh") > 0) & (
        deviation > max_deviations * F.col("mad_mwh")
    )
    reason = (
        F.when(~limits.plausible_demand(demand), "out_of_range")
        .when(exceeds_threshold, "far_from_median")
        .alias("reason")
    )
    classified = scored.select(
        "region_id",
        _format_period(F.col("date"), F.col("hour")),
        demand,
        "median_mwh",
        "mad_mwh",
        reason,
    )
    return classified.filter(F.col("reason").isNotNull())
