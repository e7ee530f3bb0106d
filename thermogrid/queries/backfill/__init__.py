"""Queries that find and backfill missing dates."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import city_days, inventory
from thermogrid.plans.backfill import Backfill, IncompleteFetchError, count_by_status
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_feeds, read_history, read_table

logger = logging.getLogger(__name__)

# Default backfill date range and end date for backfill planning.
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2025, 12, 31)
PLAN_END = dt.date(2026, 3, 21)


def backfill_pending_dates(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = PLAN_END,
) -> DataFrame:
    """List the dates per dataset whose partition is missing or has no usable data."""
    return inventory.pending_dates(
        _build_landing_calendar(spark, tables_dir, start, end)
    )


def backfill_plan_summary(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = PLAN_END,
) -> DataFrame:
    """Count the landed dates and the dates pending backfill for each dataset."""
    return inventory.summarize_backfill_plan(
        _build_landing_calendar(spark, tables_dir, start, end)
    )


def backfill_daily_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Backfill both sources for dates missing weather data and return each date's status."""
    return _build_backfill(spark, tables_dir, "raw_weather", start, end).day_by_day()


def backfill_outcome_tally(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Run the day-by-day backfill and count the dates that succeeded and failed."""
    return count_by_status(backfill_daily_job(spark, tables_dir, start, end))


def backfill_bulk_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Backfill missing weather from full-range responses, then demand for those dates, and return the records."""
    backfill = _build_backfill(spark, tables_dir, "raw_weather", start, end)
    try:
        backfill.in_bulk()
    except IncompleteFetchError as error:
        logger.error("The bulk backfill stopped: %s", error)
    records = city_days.with_parsed_date(backfill.lake.raw.scan().records())
    return records.select(
        "dataset",
        "city",
        "date",
        "temp_mean_f",
        "region_id",
        "avg_demand_mwh",
        "hours_collected",
    )


def backfill_energy_gap_repair(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Backfill missing demand data and return each date's status."""
    return _build_backfill(spark, tables_dir, "raw_energy", start, end).energy_gaps()


def _build_landing_calendar(
    spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date
) -> DataFrame:
    records = city_days.union_datasets(*read_history(spark, tables_dir))
    files = inventory.describe_files(read_table(spark, tables_dir, "raw_files"))
    return inventory.landing_calendar(
        inventory.get_folder_presence(records, files), start, end
    )


def _build_backfill(
    spark: SparkSession, tables_dir: str, table_name: str, start: dt.date, end: dt.date
) -> Backfill:
    landed_dates = inventory.collect_distinct_dates(
        read_table(spark, tables_dir, table_name), "folder_date"
    )
    return Backfill(
        Lake.scratch(spark, "backfill"),
        read_feeds(spark, tables_dir),
        start,
        end,
        landed_dates,
    )
