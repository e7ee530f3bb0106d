"""Queries that read, list and compact raw files, and read the curated table through SQL."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import inventory
from thermogrid.plans import loading
from thermogrid.queries.shared import CORE_COLUMNS, lake_from_archive
from thermogrid.sources import catalog
from thermogrid.sources.lake import Lake
from thermogrid.sources.raw_zone import RawScan
from thermogrid.sources.tables import read_history, read_table


def raw_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return file, byte and record counts for each daily raw partition."""
    return inventory.partition_inventory(
        inventory.describe_files(read_table(spark, tables_dir, "raw_files"))
    )


def curated_table_scan(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2024, 12, 15),
    end: dt.date = dt.date(2025, 1, 15),
) -> DataFrame:
    """Write all city-days, register them as a SQL table and read a date range from it."""
    table = Lake.scratch(spark, "table_scan").curated
    loading.load_city_days(table, *read_history(spark, tables_dir))
    df = catalog.read_days(spark, catalog.publish(table), start, end)
    return df.select(*CORE_COLUMNS, "is_hot_day", "is_cold_day", "year", "month", "day")
