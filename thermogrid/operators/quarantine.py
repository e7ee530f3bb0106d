"""Classify each raw record as part of a curated city-day or as rejected, with a reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions.parsing import is_valid_date
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators import city_days
from thermogrid.operators.latest import latest_per_key
from thermogrid.sources.schemas import (
    CITY_DAY_SCHEMA,
    DATASETS,
    ENERGY,
    MAIN_MEASURE,
    VALUE_SCHEMAS,
    WEATHER,
)

RECORD_KEY = ["dataset", "record_id"]

_PAIR_COLUMNS = (*city_days.KEY, *VALUE_SCHEMAS[WEATHER], *VALUE_SCHEMAS[ENERGY])


def deduplicate_records(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate `city_days.union_datasets` output by `extra_keys` and record key, keeping the last ingested row."""
    return latest_per_key(rows, [*extra_keys, *RECORD_KEY], "ingested_at")


def count_records(rows: DataFrame) -> DataFrame:
    """Return one row counting a dataset's distinct `records` and those that span multiple dates (`scattered`)."""
    date_hash = F.xxhash64("date")
    records = rows.groupBy("record_id").agg(
        (F.min(date_hash) != F.max(date_hash)).alias("scattered")
    )
    return records.agg(
        F.count("*").alias("records"), F.count_if("scattered").alias("scattered")
    )


def verdicts(rows: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS) -> DataFrame:
    """Union the output of `get_rejected_records` with one row per curated city-day.

    Curated rows have the values of both datasets and a null `reason`.
    """
    records = deduplicate_records(rows)
    pairs = assess_latest_pairs(records, limits)
    curated = (
        pairs.filter("curated")
        .withColumn("date", F.col("date").cast("string"))
        .select(*_PAIR_COLUMNS)
    )
    return get_rejected_records(records, pairs, limits).unionByName(
        curated, allowMissingColumns=True
    )


def verdicts_within_days(
    rows: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the same result as `verdicts` using window functions instead of joins.

    Each day must fit in a single task, and no record may appear under more than one date.
    """
    records = deduplicate_records(rows, "date")
    dataset = F.col("dataset")
    is_curated = F.col("curated").eqNullSafe(True)
    is_weather = dataset == WEATHER
    # Sort demand by ascending ID, then weather by descending ID, so the latest records of the two are adjacent.
    key_window = Window.partitionBy(*city_days.KEY).orderBy(
        "is_weather", "demand_id", F.desc("record_id")
    )
    with_sort_keys = records.withColumns(
        {"is_weather": is_weather, "demand_id": F.when(~is_weather, F.col("record_id"))}
    )

    def get_adjacent_value(value: Column) -> Column:
        return F.when(is_weather, F.lag(value).over(key_window)).otherwise(
            F.lead(value).over(key_window)
        )

    is_valid_pair = F.coalesce(
        _has_key() & _in_range(limits) & get_adjacent_value(_in_range(limits)),
        F.lit(False),
    )
    classified = with_sort_keys.withColumns(
        {
            "curated": F.when(
                ~get_adjacent_value(dataset).eqNullSafe(dataset), is_valid_pair
            ),
            "partner": F.lag(F.struct(*VALUE_SCHEMAS[ENERGY])).over(key_window),
        }
    )
    demand_columns = {
        name: F.when(is_curated, F.col("partner")[name]).otherwise(F.col(name))
        for name in VALUE_SCHEMAS[ENERGY]
    }
    metadata_columns = {
        name: F.when(~is_curated, F.col(name))
        for name in records.columns
        if name not in _PAIR_COLUMNS
    }
    reason = F.when(~is_curated, _rejection_reason(limits))
    rows = classified.filter(is_weather | ~is_curated).withColumns(
        {**demand_columns, **metadata_columns, "reason": reason}
    )
    return rows.select(*dict.fromkeys([*RECORD_KEY, *records.columns]), "reason")


def assess_latest_pairs(
    records: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Full outer join each dataset's latest record per city and date, and flag plausible pairs as `curated`."""
    join_inputs = (
        city_days.filter_valid_keys(records.filter(F.col("dataset") == dataset))
        for dataset in DATASETS
    )
    is_curated = F.coalesce(city_days.is_plausible(limits), F.lit(False))
    return city_days.join_latest_records(*join_inputs, "full").withColumn(
        "curated", is_curated
    )


def get_curated_days(classified: DataFrame) -> DataFrame:
    """Extract the curated city-days from the output of `verdicts`."""
    return city_days.with_features(
        city_days.filter_valid_keys(classified.filter(F.col("reason").isNull()))
    ).select(*CITY_DAY_SCHEMA)


def get_rejected_records(
    records: DataFrame, pairs: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the non-curated records with all their columns and the first applicable rejection `reason`.

    The join is on record ID, which is unique on both sides, so a city-day with many corrections causes no skew.
    """

    def build_record_key(dataset: str) -> Column:
        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.col(f"{dataset}_record_id").alias("record_id"),
        )

    latest_keys = pairs.select(
        F.inline(F.array(*map(build_record_key, DATASETS))), "curated"
    ).dropna(subset="record_id")
    rejected = (
        records.hint("merge")
        .join(latest_keys, RECORD_KEY, "left")
        .filter(~F.col("curated").eqNullSafe(True))
    )
    return rejected.withColumn("reason", _rejection_reason(limits)).drop("curated")


def _has_key() -> Column:
    return F.col("city").isNotNull() & is_valid_date(F.col("date"))


def _in_range(limits: ValidationLimits) -> Column:
    measure = F.coalesce(*MAIN_MEASURE.values())
    weather_in_range = F.when(
        F.col("dataset") == WEATHER, limits.plausible_temperature(measure)
    )
    return weather_in_range.otherwise(limits.plausible_demand(measure))


def _rejection_reason(limits: ValidationLimits) -> Column:
    """Return the reason a record is rejected. `curated` is null unless the record is the latest for its key."""
    return (
        F.when(~_has_key(), "bad_key")
        .when(F.col("curated").isNull(), "superseded")
        .when(F.coalesce(*MAIN_MEASURE.values()).isNull(), "missing_measure")
        .when(~_in_range(limits), "out_of_range")
        .otherwise("unmatched")
    )
