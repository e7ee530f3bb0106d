"""Run the jobs against a lake, or any query against a folder of input tables."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid import queries
from thermogrid.functions import dates
from thermogrid.operators import inventory
from thermogrid.plans import curation, raw_reading, reporting
from thermogrid.plans.backfill import Backfill, IncompleteFetchError
from thermogrid.plans.ingest import ingest
from thermogrid.plans.run_log import RunLog
from thermogrid.session import build_session
from thermogrid.sources import catalog, folders
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import ENERGY, WEATHER
from thermogrid.sources.tables import read_feeds, read_history
from thermogrid.streaming.curation import IncrementalCuration

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


class JobFailed(Exception):
    """Raised when a job fails fully or partially and should be retried or investigated."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a retry is needed, a hard quality rule failed or no lake exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "start" in options and options.start > options.end:
        parser.error(f"--start {options.start} is after --end {options.end}")
    if options.command is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("thermogrid").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except (JobFailed, IncompleteFetchError) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _list_queries() -> None:
    for topic in queries.TOPICS:
        print(topic)
        for name, query in queries.get_topic_queries(topic).items():
            print(f"  {name:34}{query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on the input tables."""
    result_df = queries.get_all_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df, options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest both sources for each day, then log the runs and emit metrics and alerts."""
    days = dates.date_range(options.start, options.end)
    result = ingest(
        Lake(spark, options.lake),
        read_feeds(spark, options.tables),
        days,
        options.deployment,
    )
    _show(result.summaries.orderBy("run_date").select("body"), options)
    if result.retry_dates:
        raise JobFailed(
            f"Both sources failed on {', '.join(map(str, result.retry_dates))}."
        )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the missing days in a date range."""
    lake = Lake(spark, options.lake)
    dataset = ENERGY if options.method == "energy" else WEATHER
    delivered_days = raw_reading.delivered_days(
        lake, dataset, options.start, options.end
    )
    backfill = Backfill(
        lake,
        read_feeds(spark, options.tables),
        options.start,
        options.end,
        delivered_days,
    )
    method = {
        "daily": backfill.day_by_day,
        "bulk": backfill.in_bulk,
        "energy": backfill.energy_gaps,
    }[options.method]
    _show(method().orderBy("date"), options)


def _curate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean, join, validate and publish the raw data for a date range."""
    lake = (
        Lake(spark, options.lake)
        if options.tables
        else _open_existing_lake(spark, options)
    )
    start = options.start
    end = options.end
    now = dates.utc_now()
    span = {
        "day": curation.daily_runs,
        "month": curation.monthly_runs,
        "range": curation.one_run,
    }[options.per]
    if options.tables:
        runs = curation.reprocess(
            lake, *read_history(spark, options.tables), start, end, span, now=now
        )
    else:
        runs = curation.curate_range(lake, start, end, span, now=now)
    is_current_batch = F.col("processed_at") == now
    _show(
        curation.runs_log(lake)
        .read()
        .filter(is_current_batch)
        .drop("processed_at")
        .orderBy("start_date"),
        options,
    )
    if failed_runs := [run for run in runs if run.failed_rule]:
        violations_df = (
            curation.offenders_log(lake)
            .read()
            .filter(is_current_batch & (F.col("rule") != "thin_dates"))
        )
        _show(
            violations_df.drop("processed_at").orderBy(
                "start_date", "rule", "sample_no"
            ),
            options,
        )
        raise JobFailed(
            f"{len(failed_runs)} of {len(runs)} runs broke a hard rule and wrote nothing."
        )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Curate the days whose raw files were added, rewritten or removed since the last call."""
    job = IncrementalCuration(_open_existing_lake(spark, options))
    job.run(job.arrivals(), options.every)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the raw files of every month that overlaps the date range into monthly Parquet."""
    _show(
        raw_reading.compact_months(
            _open_existing_lake(spark, options), options.start, options.end
        ),
        options,
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the raw daily partitions with their files and records."""
    files_df = _open_existing_lake(spark, options).raw.scan().files()
    _show(
        inventory.partition_inventory(files_df).orderBy("dataset", "folder_date"),
        options,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and write the eight standard reports from the curated table."""
    _show(
        reporting.run_reports(_open_existing_lake(spark, options), options.table_name),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the views city_days and run_log, or over the curated table under a custom name."""
    lake = _open_existing_lake(spark, options)
    lake.curated.read().createOrReplaceTempView("city_days")
    RunLog(lake).read().createOrReplaceTempView("run_log")
    if options.table_name:
        catalog.publish(lake.curated, options.table_name)
    _show(spark.sql(options.statement), options)


def _runs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the run records for the given dates, or all failed runs if no dates are given."""
    run_log = RunLog(_open_existing_lake(spark, options))
    _show(
        (run_log.lookup(*options.dates) if options.dates else run_log.failed()).orderBy(
            "run_date"
        ),
        options,
    )


def _open_existing_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    """Open the lake, or fail if it is missing. Missing tables read as empty, which would hide a mistyped path."""
    if not folders.glob(spark, options.lake):
        raise JobFailed(f"There is no lake at {options.lake}.")
    return Lake(spark, options.lake)


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermogrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    date_kwargs = {
        "type": dt.date.fromisoformat,
        "default": dates.yesterday(),
        "metavar": "YYYY-MM-DD",
    }
    common_flags = {
        "--tables": {"required": True, "help": "folder of the input tables"},
        "--lake": {"required": True, "help": "root folder of the lake"},
        "--start": {**date_kwargs, "help": "first day (default: yesterday in UTC)"},
        "--end": {**date_kwargs, "help": "last day (default: yesterday in UTC)"},
        "--table-name": {
            "help": "publish the curated table in the catalog as [DATABASE.]NAME"
        },
        "--rows": {"type": int, "default": 40, "help": "rows to print (default: 40)"},
        "--master": {"help": "Spark master, unless spark-submit sets it"},
    }

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in (*flags, "--rows", "--master"):
            subparser.add_argument(flag, **common_flags[flag])
        return subparser

    query_parser = add_command("query", _query, "--tables")
    query_parser.add_argument(
        "name",
        choices=queries.get_all_queries(),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "--tables", "--lake", "--start", "--end"
    )
    ingest_parser.add_argument(
        "--deployment", type=int, default=0, help="id under which the runs are logged"
    )

    backfill_parser = add_command(
        "backfill", _backfill, "--tables", "--lake", "--start", "--end"
    )
    backfill_parser.add_argument("method", choices=("daily", "bulk", "energy"))

    curate_parser = add_command("curate", _curate, "--lake", "--start", "--end")
    curate_parser.add_argument(
        "--per",
        choices=("day", "month", "range"),
        default="day",
        help="what is assessed as one",
    )
    curate_parser.add_argument(
        "--tables",
        help="take the records from this folder's history tables instead of the raw zone",
    )

    add_command("watch", _watch, "--lake").add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("compact", _compact, "--lake", "--start", "--end")
    add_command("inventory", _inventory, "--lake")
    add_command("report", _report, "--lake", "--table-name")
    add_command("sql", _sql, "--lake", "--table-name").add_argument("statement")
    add_command("runs", _runs, "--lake").add_argument(
        "dates", nargs="*", type=dt.date.fromisoformat, metavar="YYYY-MM-DD"
    )
    return parser
