"""Daily ingestion: land both sources, then write logs, metrics and alerts for each run."""

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from thermogrid.functions.dates import utc_now, yesterday
from thermogrid.operators import runs
from thermogrid.plans.landing import (
    LANDING_FUNCTIONS,
    DayOutcome,
    LandingLog,
    summarize_exception,
)
from thermogrid.plans.run_log import RunLog
from thermogrid.session import run_concurrently
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import DATASETS, TABLE_SCHEMAS, Schema
from thermogrid.sources.stored import AppendOnlyTable, create_local_dataframe
from thermogrid.sources.tables import Feeds

logger = logging.getLogger(__name__)

_ATTEMPT_SCHEMA: Schema = {
    "deployment_id": "bigint",
    "run_date": "date",
    "run_ts": "timestamp",
}
_METRIC_SCHEMA: Schema = {
    **_ATTEMPT_SCHEMA,
    "metric": "string",
    "value": "bigint",
    "unit": "string",
}
_ALERT_SCHEMA: Schema = {
    **_ATTEMPT_SCHEMA,
    "severity": "string",
    "retry": "boolean",
    "failed_source": "string",
    "subject": "string",
    "message": "string",
}


@dataclass(frozen=True)
class IngestResult:
    """Run records, JSON summaries of the runs that landed data, and the dates to retry.

    `failed_stores` lists the operational tables that could not be written.
    """

    runs: DataFrame
    summaries: DataFrame
    retry_dates: list[dt.date]
    failed_stores: list[str]


def metrics_log(lake: Lake) -> AppendOnlyTable:
    return lake.log("metrics", _METRIC_SCHEMA)


def alerts_log(lake: Lake) -> AppendOnlyTable:
    return lake.log("alerts", _ALERT_SCHEMA)


def ingest(
    lake: Lake,
    feeds: Feeds,
    run_dates: Sequence[dt.date] | None = None,
    deployment_id: int = 0,
    now: dt.datetime | None = None,
) -> IngestResult:
    """Run ingestion once per date, defaulting to yesterday in UTC.

    Each source processes all dates in one batch, so they share the same `run_ts` and `duration_ms`.
    A rerun overwrites the day's files and run record. A failed write to an operational table is logged
    as a warning and does not block the other writes or the result.
    """
    now = now or utc_now()
    days = [yesterday(now)] if run_dates is None else sorted(set(run_dates))
    source_results = run_concurrently(
        lake.spark,
        [
            partial(_try_land_source, lake, feeds, source, days, now)
            for source in DATASETS
        ],
    )
    day_outcomes = [outcome for outcomes, _ in source_results for outcome in outcomes]
    outcome_rows = [
        {
            "deployment_id": deployment_id,
            "run_date": outcome.date,
            "run_ts": now,
            "source": outcome.dataset,
            "records": outcome.records,
            "duration_ms": duration_ms,
            "error": outcome.error and f"{outcome.dataset}: {outcome.error}",
        }
        for outcomes, duration_ms in source_results
        for outcome in outcomes
    ]

    attempts = runs.attempts(
        create_local_dataframe(
            lake.spark, outcome_rows, TABLE_SCHEMAS["source_outcomes"]
        ).coalesce(1)
    )
    writers = {
        "ledger": partial(LandingLog(lake).record, "ingest", day_outcomes),
        "run_log": partial(RunLog(lake).upsert, attempts),
        "metrics": partial(metrics_log(lake).append, runs.metrics(attempts)),
        "alerts": partial(alerts_log(lake).append, runs.alerts(attempts)),
    }
    write_results = run_concurrently(
        lake.spark, [partial(_try_store, *item) for item in writers.items()]
    )
    failed_stores = [
        name for name, succeeded in zip(writers, write_results) if not succeeded
    ]

    retry_dates = sorted(
        set(days) - {outcome.date for outcome in day_outcomes if outcome.error is None}
    )
    logger.info("Ingested %d dates; %d lost both sources.", len(days), len(retry_dates))
    return IngestResult(
        runs.select_run_records(attempts),
        runs.summaries(attempts),
        retry_dates,
        failed_stores,
    )


def _try_store(name: str, write: Callable[[], None]) -> bool:
    try:
        write()
    except Exception as exc:
        logger.warning("Writing the %s failed: %s", name, summarize_exception(exc))
        return False
    return True


def _try_land_source(
    lake: Lake, feeds: Feeds, source: str, days: list[dt.date], now: dt.datetime
) -> tuple[list[DayOutcome], int]:
    """Land one source and return its outcomes and duration in milliseconds. An exception marks all days as failed."""
    start_time = time.monotonic()
    try:
        outcomes = LANDING_FUNCTIONS[source](lake, feeds, days, now)
    except Exception as exc:
        logger.exception("Landing %s failed.", source)
        error = summarize_exception(exc)
        outcomes = [
            DayOutcome(source, day, answered=0, unanswered=0, records=0, error=error)
            for day in days
        ]
    return outcomes, round(1000 * (time.monotonic() - start_time))
