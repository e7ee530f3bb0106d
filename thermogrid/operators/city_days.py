"""Clean raw records and join weather with demand by city and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import dates, temperature
from thermogrid.functions.parsing import is_valid_date, parse_day
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators.latest import latest_per_key
from thermogrid.operators.skew import skew_join
from thermogrid.sources.schemas import (
    CITY_DAY_SCHEMA,
    ENERGY,
    MAIN_MEASURE,
    VALUE_SCHEMAS,
    WEATHER,
)

# Date comes first because records are stored in date order, which makes the sort cheap.
KEY = ("date", "city")


def union_datasets(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Union the weather and energy records, tagging each with its source `dataset`."""
    return weather.withColumn("dataset", F.lit(WEATHER)).unionByName(
        energy.withColumn("dataset", F.lit(ENERGY)), allowMissingColumns=True
    )


def with_parsed_date(records: DataFrame) -> DataFrame:
    """Parse the raw `date` string into a date, or null if it is invalid."""
    return records.withColumn("date", parse_day(F.col("date")))


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Keep raw records with a non-null city and a valid date, and cast `date` to a date type."""
    raw_date = F.col("date")
    return records.filter(
        F.col("city").isNotNull() & is_valid_date(raw_date)
    ).withColumn("date", raw_date.try_cast("date"))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each city and valid date."""
    return latest_per_key(filter_valid_keys(records), KEY, "record_id")


def clean(records: DataFrame, dataset: str) -> DataFrame:
    """Select a dataset's typed columns and drop records with a null main measure. Duplicates are kept."""
    return with_parsed_date(_select_measured_records(records, dataset))


def _select_measured_records(records: DataFrame, dataset: str) -> DataFrame:
    return records.filter(F.col(MAIN_MEASURE[dataset]).isNotNull()).select(
        "city", "date", *VALUE_SCHEMAS[dataset]
    )


def joined_rows(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Join cleaned weather and energy records before any quality checks. Duplicate keys multiply rows.

    This join is only needed to list the joined rows themselves. Counts and checks
    use `quality.profile_keys`, which multiplies per-key counts instead.
    """
    # A valid date has only one string representation, so joining on the string avoids parsing it twice.
    return filter_valid_keys(
        skew_join(
            _select_measured_records(weather, WEATHER),
            _select_measured_records(energy, ENERGY),
            ["city", "date"],
        )
    )


def join_unique_records(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Compute `joined_rows` for records that passed the duplicate check.

    Duplicates with no match in the other dataset are deduplicated before the join.
    """

    def deduplicate(records: DataFrame, dataset: str) -> DataFrame:
        return latest_per_key(clean(records, dataset), KEY, MAIN_MEASURE[dataset])

    return _merge_join_latest(
        deduplicate(weather, WEATHER), deduplicate(energy, ENERGY), "inner"
    )


def join_latest_records(
    weather: DataFrame, energy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest record of each dataset per city and date, keeping both IDs as `*_record_id`.

    Both inputs must come from `filter_valid_keys`.
    """

    def select_latest(records: DataFrame, dataset: str) -> DataFrame:
        record_id = F.col("record_id").alias(f"{dataset}_record_id")
        return latest_per_key(records, KEY, "record_id").select(
            *KEY, record_id, *VALUE_SCHEMAS[dataset]
        )

    return _merge_join_latest(
        select_latest(weather, WEATHER), select_latest(energy, ENERGY), how
    )


def _merge_join_latest(weather: DataFrame, energy: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two `latest_per_key` outputs, reusing their partitioning and sort order."""
    return weather.hint("merge").join(energy, list(KEY), how)


def is_plausible(limits: ValidationLimits = DEFAULT_LIMITS) -> Column:
    """Return true if mean temperature and demand are both non-null and within limits, otherwise false or null."""
    return limits.plausible_temperature(F.col("temp_mean_f")) & limits.plausible_demand(
        F.col("avg_demand_mwh")
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the daily temperature range and the hot and cold flags."""
    mean_temp = F.col("temp_mean_f")
    return df.withColumns(
        {
            "temp_range_f": temperature.daily_range(
                F.col("temp_max_f"), F.col("temp_min_f")
            ),
            "is_hot_day": temperature.is_hot(mean_temp),
            "is_cold_day": temperature.is_cold(mean_temp),
        }
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Add the report grouping labels and partition keys. Requires the columns from `with_features`."""
    return df.withColumns(
        {
            "temp_band": temperature.band(F.col("temp_mean_f")),
            "extreme_label": temperature.extreme_label(
                F.col("is_hot_day"), F.col("is_cold_day")
            ),
            "season": dates.season(F.col("date")),
            **dates.partition_keys(F.col("date")),
        }
    )


def city_days(
    weather: DataFrame, energy: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per city and date whose latest weather and energy records are both plausible.

    Corrections are applied before validation, so an invalid correction drops the day
    instead of falling back to an older record.
    """
    valid_pairs = join_latest_records(
        filter_valid_keys(weather), filter_valid_keys(energy)
    ).filter(is_plausible(limits))
    return with_features(valid_pairs).select(*CITY_DAY_SCHEMA)


def region_days(days: DataFrame) -> DataFrame:
    """Aggregate city-days by region and date. Each city row holds its region's total demand, so it is not summed."""
    return (
        days.filter(F.col("region_id").isNotNull())
        .groupBy("region_id", "date")
        .agg(
            F.count("*").alias("cities"),
            F.avg("temp_mean_f").alias("temp_f"),
            F.max("avg_demand_mwh").alias("demand_mwh"),
            F.count_if("is_hot_day").alias("hot_cities"),
            F.count_if("is_cold_day").alias("cold_cities"),
        )
    )
