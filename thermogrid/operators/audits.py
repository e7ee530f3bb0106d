"""Audit the raw history for dropped, inconsistent and late-arriving records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators import city_days, quality, sites
from thermogrid.operators.city_days import KEY, union_datasets
from thermogrid.operators.latest import latest_per_key
from thermogrid.sources.schemas import DATASETS, ENERGY, MAIN_MEASURE, WEATHER

ON_TIME_DAYS = 2


def stage_counts_by_day(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Count raw, clean and joined rows for every `folder_date` from first to last, including empty days."""
    stages = [
        "weather_raw",
        "energy_raw",
        "weather_clean",
        "energy_clean",
        "joined_rows",
    ]
    profile = quality.profile_keys(
        weather,
        energy,
        by=["folder_date"],
        admitted=F.col("date") == F.col("folder_date"),
    )
    counts = profile.groupBy("folder_date").agg(
        *[F.sum(name).alias(name) for name in stages]
    )
    # There is at most one row per calendar day, so a single-partition window is safe for filling date gaps.
    next_date = F.lead("folder_date").over(
        Window.partitionBy(F.lit(0)).orderBy("folder_date")
    )
    date_range = F.sequence(
        "folder_date", F.coalesce(F.date_sub("following", 1), "folder_date")
    )
    calendar = counts.withColumn("following", next_date).withColumn(
        "day", F.explode(date_range)
    )
    filled_counts = [
        F.when(F.col("day") == F.col("folder_date"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in stages
    ]

    no_weather = F.col("weather_raw") == 0
    no_energy = F.col("energy_raw") == 0
    empty_source = (
        F.when(no_weather & no_energy, "both")
        .when(no_weather, WEATHER)
        .when(no_energy, ENERGY)
    )
    return calendar.select(
        F.col("day").alias("folder_date"), *filled_counts
    ).withColumn("empty_source", empty_source)


def unmatched_city_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return city-days measured by only one source, with the most specific reason the other is missing."""
    records = city_days.filter_valid_keys(union_datasets(weather, energy))

    # Encode each key's presence flags as a bitmask so that all three aggregations below share one scan.
    row_bits = {WEATHER: 1, ENERGY: 2}
    measure_bits = {WEATHER: 4, ENERGY: 8}
    bitmask = sum(
        F.when(F.col("dataset") == name, row_bits[name]).otherwise(0)
        + F.when(F.col(MAIN_MEASURE[name]).isNotNull(), measure_bits[name]).otherwise(0)
        for name in DATASETS
    )
    # Filter null dates up front. The date join would push this filter into only two branches, forcing a second scan.
    key_flags = (
        records.filter(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(F.bit_or(bitmask).alias("of_key"))
    )

    def has_bit(column: str, bit: Column | int) -> Column:
        return F.col(column).bitwiseAND(bit) != 0

    has_weather = has_bit("of_key", measure_bits[WEATHER])
    city_flags, date_flags = (
        key_flags.groupBy(name).agg(F.bit_or("of_key").alias(f"of_{name}"))
        for name in ("city", "date")
    )
    # `date_flags` has one row per calendar day regardless of input size, so it is safe to broadcast.
    unmatched = key_flags.filter(has_weather != has_bit("of_key", measure_bits[ENERGY]))
    unmatched = unmatched.join(city_flags, "city").join(F.broadcast(date_flags), "date")

    missing_source_bit = F.when(has_weather, row_bits[ENERGY]).otherwise(
        row_bits[WEATHER]
    )
    reason = (
        F.when(has_bit("of_key", missing_source_bit), "null_measure")
        .when(~has_bit("of_city", missing_source_bit), "unknown_city")
        .when(~has_bit("of_date", missing_source_bit), "missing_day")
        .otherwise("missing_record")
    )
    missing_source = F.when(has_weather, ENERGY).otherwise(WEATHER)
    return unmatched.select(
        "city", "date", missing_source.alias("missing_source"), reason.alias("reason")
    )


def reconcile_landed_demand(
    feed_days: DataFrame, energy: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Reconcile each measured region-day of the hourly feed with its latest landed record.

    `verdict` is the first that applies of `missing`, `implausible`, `short` (fewer hours than the feed)
    and `differs` (by more than 1% of the landed mean); otherwise it is `agrees`.
    """
    join_keys = ["region_id", "date"]

    def select_measures(days: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "avg_demand_mwh": f"{prefix}_mwh",
            "hours_collected": f"{prefix}_hours",
        }
        return days.select(*join_keys, *renames).withColumnsRenamed(renames)

    landed = select_measures(
        latest_per_key(city_days.get_latest_records(energy), join_keys, "record_id"),
        "landed",
    )
    # Compare as decimals to keep the 1% boundary exact. A feed value that overflows the cast is a mismatch anyway.
    landed_mwh, feed_mwh = (
        F.col(name).try_cast("decimal(27,20)") for name in ("landed_mwh", "feed_mwh")
    )
    verdict = (
        F.when(F.col("landed_mwh").isNull(), "missing")
        .when(~limits.plausible_demand(F.col("landed_mwh")), "implausible")
        .when(F.col("landed_hours") < F.col("feed_hours"), "short")
        .when(100 * F.abs(landed_mwh - feed_mwh) <= landed_mwh, "agrees")
        .otherwise("differs")
    )
    feed = select_measures(feed_days.filter(F.col("hours_collected") > 0), "feed")
    return feed.join(landed, join_keys, "left").withColumn("verdict", verdict)


def region_fanout_audit(energy: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return region-days whose cities report different demand values or do not match the region map."""
    latest = city_days.get_latest_records(energy).filter(F.col("region_id").isNotNull())
    mapped = latest.join(
        region_map.withColumnRenamed("region_id", "mapped_region"), "city", "left"
    )
    per_value = mapped.groupBy("region_id", "date", "avg_demand_mwh").agg(
        F.count("*").alias("cities"),
        F.count_if(F.col("mapped_region") == F.col("region_id")).alias("own_cities"),
    )
    per_day = per_value.groupBy("region_id", "date").agg(
        F.sum("cities").alias("cities"),
        F.count("avg_demand_mwh").alias("distinct_demands"),
        F.sum("own_cities").alias("own_cities"),
    )
    audited = per_day.join(
        sites.count_cities_per_region(region_map), "region_id", "left"
    ).select(
        "region_id",
        "date",
        "cities",
        "distinct_demands",
        (F.col("cities") - F.col("own_cities")).alias("foreign_cities"),
        (F.coalesce("city_count", F.lit(0)) - F.col("own_cities")).alias(
            "absent_cities"
        ),
    )
    return audited.filter(
        "distinct_demands > 1 OR foreign_cities > 0 OR absent_cities > 0"
    )


def landing_delay_profile(
    weather: DataFrame, energy: DataFrame, on_time_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Summarize the initial ingestion delay and the number of corrected city-days per dataset and month."""
    records = city_days.filter_valid_keys(union_datasets(weather, energy))
    key_stats = records.groupBy("dataset", *KEY).agg(
        F.datediff(dates.utc_date(F.min("ingested_at")), "date").alias("delay"),
        (F.min("record_id") < F.max("record_id")).alias("corrected"),
    )
    return key_stats.groupBy(
        "dataset", dates.month_start(F.col("date")).alias("month_start")
    ).agg(
        F.count("*").alias("city_days"),
        F.count_if(F.col("delay") > on_time_days).alias("late_city_days"),
        F.count_if("corrected").alias("corrected_city_days"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def region_membership_history(energy: DataFrame) -> DataFrame:
    """Return the date ranges in which each city reported under a single region.

    A city reports its region's demand, so a region change causes a level shift in its series. Comparisons
    that span the change, such as year over year, reflect the reassignment rather than a change in behaviour.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    region_changed = F.col("region_id") != F.lag("region_id").over(city_window)
    days = (
        city_days.get_latest_records(energy)
        .filter(F.col("region_id").isNotNull())
        .withColumn("moved", region_changed)
    )
    periods = (
        days.withColumn("moves_before", F.count_if("moved").over(city_window))
        .groupBy("city", "moves_before", "region_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
        )
    )
    return periods.withColumn(
        "is_current",
        F.col("last_date") == F.max("last_date").over(Window.partitionBy("city")),
    )


def find_unlisted_city_names(
    weather: DataFrame, energy: DataFrame, city_list: DataFrame
) -> DataFrame:
    """Return raw city names missing from the city list, each with its probable match in the list.

    Names are matched exactly everywhere else, so differences in case, surrounding spaces or Unicode
    normalization silently drop records. This audit reports such names but does not correct them.
    """
    name_stats = (
        union_datasets(weather, energy)
        .filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            *[
                F.count_if(F.col("dataset") == dataset).alias(f"{dataset}_rows")
                for dataset in DATASETS
            ],
            F.min("folder_date").alias("first_seen"),
            F.max("folder_date").alias("last_seen"),
        )
    )
    join_key = F.collate(F.trim("city"), "UNICODE_CI_AI").alias("spelling")
    listed = city_list.groupBy(join_key).agg(F.min("city").alias("probable_city"))
    unlisted = name_stats.join(city_list, "city", "left_anti").select("*", join_key)
    return unlisted.join(listed, "spelling", "left").drop("spelling")
