"""Data quality checks and audits over the full history."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import audits, readings
from thermogrid.queries.shared import read_hours
from thermogrid.sources.tables import read_history, read_table


def stage_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per day at the raw, clean and joined stages and flag sources with no data."""
    return audits.stage_counts_by_day(*read_history(spark, tables_dir))


def unmatched_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the city-days dropped by the join and the source responsible for each."""
    return audits.unmatched_city_days(*read_history(spark, tables_dir))


def region_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find region-days whose city records are inconsistent with each other or with the region map."""
    energy = read_table(spark, tables_dir, "raw_energy")
    region_map = read_table(spark, tables_dir, "region_map")
    return audits.region_fanout_audit(energy, region_map)


def landed_demand_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the hourly feed with landed demand to find region-days that need to be refetched."""
    daily_demand = readings.daily_rollup(read_hours(spark, tables_dir))
    return audits.reconcile_landed_demand(
        daily_demand, read_table(spark, tables_dir, "raw_energy")
    )


def landing_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize ingestion delay and correction frequency by dataset and month."""
    return audits.landing_delay_profile(*read_history(spark, tables_dir))


def region_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date ranges during which each city reported under a given grid region."""
    return audits.region_membership_history(read_table(spark, tables_dir, "raw_energy"))


def unlisted_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find city names missing from the city list and suggest the most likely match for each."""
    return audits.find_unlisted_city_names(
        *read_history(spark, tables_dir), read_table(spark, tables_dir, "city_list")
    )
