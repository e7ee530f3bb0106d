"""Monitoring queries for the daily ingest across deployments."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.operators import runs
from thermogrid.plans.run_log import RunLog
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import read_table
from thermogrid.streaming import replay


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each attempt as a success, partial failure or total failure."""
    return runs.select_run_records(_read_attempts(spark, tables_dir))


def run_log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all attempts into a stored run log in batches and return the log."""
    run_log = RunLog(Lake.scratch(spark, "run_log"))
    for batch in replay.split_by_timestamp(
        read_table(spark, tables_dir, "source_outcomes"), "run_ts"
    ):
        run_log.upsert(runs.attempts(batch))
    return run_log.read()


def run_lookup(
    spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 9, 15)
) -> DataFrame:
    """Return each deployment's latest run record for `run_date`."""
    return runs.get_latest_runs(
        _read_attempts(spark, tables_dir).filter(F.col("run_date") == F.lit(run_date))
    )


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the run dates where both sources failed in the latest attempt."""
    return runs.failed_runs(_read_attempts(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the five monitoring metrics for each attempt."""
    return runs.metrics(_read_attempts(spark, tables_dir))


def run_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a warning or failure alert for each attempt with a failed source."""
    return runs.alerts(_read_attempts(spark, tables_dir))


def daily_success_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the days on which a deployment had an unsuccessful attempt."""
    return runs.daily_alarms(_read_attempts(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a JSON summary for each attempt, excluding total failures."""
    return runs.summaries(_read_attempts(spark, tables_dir))


def run_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the success rate, recoveries and run times per deployment and month."""
    return runs.monthly_success(_read_attempts(spark, tables_dir))


def source_outage_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of consecutive days on which a deployment received no data from a source."""
    return runs.find_outage_periods(read_table(spark, tables_dir, "source_outcomes"))


def _read_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.attempts(read_table(spark, tables_dir, "source_outcomes"))
