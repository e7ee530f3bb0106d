"""Queries that transform raw records into curated city-days."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.operators import city_days
from thermogrid.plans import loading
from thermogrid.plans.late_records import MergedCityDays
from thermogrid.queries.shared import CORE_COLUMNS, lake_from_archive
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import CURATED_SCHEMA, ENERGY, FEATURE_SCHEMA, WEATHER
from thermogrid.sources.tables import read_history, read_table


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed weather records with a non-null mean temperature."""
    return city_days.clean(read_table(spark, tables_dir, "raw_weather"), WEATHER)


def clean_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed demand records with a non-null mean demand."""
    return city_days.clean(read_table(spark, tables_dir, "raw_energy"), ENERGY)


def city_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join weather and demand without validation, keeping all measures from both."""
    return city_days.joined_rows(*read_history(spark, tables_dir))


def city_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join weather and demand without validation and add all features, labels and partition keys."""
    df = city_days.with_labels(
        city_days.with_features(city_day_join(spark, tables_dir))
    )
    return df.select(
        *CORE_COLUMNS,
        *FEATURE_SCHEMA,
        "temp_band",
        "extreme_label",
        "season",
        "year",
        "month",
        "day"
    )


def curated_day_overwrite(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Load on-time records, overwrite a date range to include late-arriving records, and return the table."""
    table = replace(
        Lake.scratch(spark, "reload").curated,
        schema={**CURATED_SCHEMA, "load_no": "int"},
    )
    weather, energy = read_history(spark, tables_dir)
    is_on_time = dates.utc_date(F.col("ingested_at")) <= F.date_add("folder_date", 1)
    loading.load_city_days(
        table, weather.filter(is_on_time), energy.filter(is_on_time), load_no=1
    )
    loading.load_city_days(table, weather, energy, start, end, load_no=2)
    return table.read().select(*CORE_COLUMNS, "load_no")


def curated_late_record_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally merge the history into a stored table, counting inserts, updates and deletes."""
    table = MergedCityDays(Lake.scratch(spark, "late_records"))
    return table.merge(*read_history(spark, tables_dir), through=dt.date.max)


def curate_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the full history without aborting and return quarantined records with their rejection reasons."""
    quarantined = loading.load_with_quarantine(
        Lake.scratch(spark, "quarantine"), *read_history(spark, tables_dir)
    )
    return quarantined.select(
        "dataset", "record_id", "city", F.col("date").alias("date_text"), "reason"
    )
