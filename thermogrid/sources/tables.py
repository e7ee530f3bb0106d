"""Readers for the input tables, each stored as a Parquet file or folder in a common directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from thermogrid.sources.schemas import TABLE_SCHEMAS, to_ddl


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(tables_dir, name)
    )


def read_history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw weather and energy tables."""
    return read_table(spark, tables_dir, "raw_weather"), read_table(
        spark, tables_dir, "raw_energy"
    )


@dataclass(frozen=True)
class Feeds:
    """Inputs to the landing jobs: city and region lookup tables, and weather and demand API responses.

    `table` loads a table by name. Tables are loaded lazily, so an unreadable
    table fails only the source that depends on it.
    """

    table: Callable[[str], DataFrame]

    @property
    def city_list(self) -> DataFrame:
        return self.table("city_list")

    @property
    def region_map(self) -> DataFrame:
        return self.table("region_map")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    @property
    def demand_payloads(self) -> DataFrame:
        return self.table("demand_payloads")


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """Return the feeds in `tables_dir`. Each table's files are listed once, so a job sees a consistent snapshot."""
    return Feeds(cache(partial(read_table, spark, tables_dir)))
