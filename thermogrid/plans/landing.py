"""Land API responses as raw daily partitions and track the outcomes in the landing log."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.dates import format_date_ranges, is_in_dates, utc_now
from thermogrid.operators import demand_responses, inventory, sites, weather_responses
from thermogrid.operators.latest import latest_per_key
from thermogrid.operators.runs import NO_RECORDS
from thermogrid.session import run_concurrently
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import DATASETS, ENERGY, WEATHER, Schema
from thermogrid.sources.stored import AppendOnlyTable
from thermogrid.sources.tables import Feeds
from thermogrid.sources.workspace import cached

logger = logging.getLogger(__name__)

NOT_WRITTEN = "not written"

_LANDING_SCHEMA: Schema = {
    "job": "string",
    "dataset": "string",
    "date": "date",
    "answered": "bigint",
    "unanswered": "bigint",
    "records": "bigint",
    "error": "string",
    "recorded_at": "timestamp",
}


@dataclass(frozen=True)
class DayOutcome:
    """The landing outcome for one dataset and day. `answered` and `unanswered` count cities or regions."""

    dataset: str
    date: dt.date
    answered: int
    unanswered: int
    records: int
    error: str | None

    @property
    def write_failed(self) -> bool:
        return (self.error or "").startswith(NOT_WRITTEN)

    def unwritten(self, reason: str) -> "DayOutcome":
        return replace(self, records=0, error=f"{NOT_WRITTEN}: {reason}")


def summarize_exception(exc: Exception) -> str:
    return f"{type(exc).__name__}: {getattr(exc, 'java_exception', exc)}".splitlines()[
        0
    ]


@dataclass(frozen=True)
class LandingLog:
    """A log of all landing outcomes.

    Entries are written after the data files, so a partially written day never counts as landed.
    """

    lake: Lake

    @property
    def _log(self) -> AppendOnlyTable:
        return self.lake.log("landings", _LANDING_SCHEMA)

    def record(self, job: str, outcomes: Sequence[DayOutcome]) -> None:
        audit_columns = {"job": job, "recorded_at": utc_now()}
        self._log.append_entries(
            [asdict(outcome) | audit_columns for outcome in outcomes]
        )
        for dataset in DATASETS:
            if failed_days := [
                outcome.date
                for outcome in outcomes
                if outcome.dataset == dataset and outcome.error
            ]:
                logger.warning(
                    "No %s landed on %s; see %s.",
                    dataset,
                    format_date_ranges(failed_days),
                    self._log.path,
                )

    def landed_days(self, dataset: str) -> set[dt.date]:
        landed = self._log.read().filter(
            (F.col("dataset") == dataset) & F.col("error").isNull()
        )
        return set(inventory.collect_distinct_dates(landed, "date"))

    def latest(self, job: str) -> DataFrame:
        """Return a job's latest outcome per dataset and day, with a `status` of `success` or `failed`."""
        outcomes = latest_per_key(
            self._log.read().filter(F.col("job") == job),
            ["dataset", "date"],
            "recorded_at",
        )
        return outcomes.withColumn(
            "status", F.when(F.col("error").isNull(), "success").otherwise("failed")
        )


def unanswered_cities(lake: Lake) -> AppendOnlyTable:
    """Return the log of cities whose missing response prevented a date's weather from landing."""
    return lake.log(
        "unanswered_cities",
        {"date": "date", "city": "string", "reported_at": "timestamp"},
    )


def skipped_regions(lake: Lake) -> AppendOnlyTable:
    """Return the log of regions whose demand did not land, with the date and reason."""
    return lake.log(
        "skipped_regions",
        {
            "date": "date",
            "region_id": "string",
            "reason": "string",
            "reported_at": "timestamp",
        },
    )


def collect_weather_request_days(feeds: Feeds) -> list[dt.date]:
    return inventory.collect_distinct_dates(
        weather_responses.filter_single_day_requests(feeds.weather_payloads), "date"
    )


def collect_demand_request_days(feeds: Feeds) -> list[dt.date]:
    return inventory.collect_distinct_dates(feeds.demand_payloads, "request_date")


def collect_request_days(feeds: Feeds) -> list[dt.date]:
    """Return the distinct dates of single-day requests to either API."""
    return sorted(
        {*collect_weather_request_days(feeds), *collect_demand_request_days(feeds)}
    )


def land_weather(
    lake: Lake, feeds: Feeds, days: Sequence[dt.date], now: dt.datetime
) -> list[DayOutcome]:
    """Land single-day weather responses. A day lands only if every listed city has a usable response."""
    requests = weather_responses.filter_single_day_requests(
        feeds.weather_payloads
    ).filter(is_in_dates("date", days))
    city_count = feeds.city_list.count()
    with cached(
        weather_responses.get_single_day_responses(requests, feeds.city_list)
    ) as responses:
        outcomes = []
        for day, response_count, record_count in _count_by_day(
            responses, days, F.count_if("has_record")
        ):
            if response_count < city_count:
                error = f"no usable answer for {city_count - response_count} of {city_count} cities"
                outcomes.append(
                    DayOutcome(
                        WEATHER,
                        day,
                        response_count,
                        city_count - response_count,
                        0,
                        error,
                    )
                )
            else:
                outcomes.append(
                    DayOutcome(
                        WEATHER,
                        day,
                        response_count,
                        0,
                        record_count,
                        None if record_count else NO_RECORDS,
                    )
                )

        outcomes = _write_days(lake, responses.filter("has_record"), outcomes, now)
        if incomplete_days := [
            outcome.date for outcome in outcomes if outcome.unanswered
        ]:
            missing = weather_responses.unanswered_cities(
                responses, feeds.city_list, incomplete_days
            )
            unanswered_cities(lake).append(
                missing.withColumn("reported_at", F.lit(now))
            )
    return outcomes


def land_weather_ranges(
    lake: Lake, responses: DataFrame, days: Sequence[dt.date], now: dt.datetime
) -> list[DayOutcome]:
    """Land only the given days from the output of `weather_responses.get_range_responses`."""
    entries = weather_responses.explode_daily_entries(responses).filter(
        is_in_dates("date", days)
    )
    with cached(weather_responses.get_latest_entries(entries)) as records:
        counts = _count_by_day(records, days, F.count("*"))
        outcomes = [
            DayOutcome(
                WEATHER,
                day,
                city_count,
                0,
                record_count,
                None if record_count else NO_RECORDS,
            )
            for day, city_count, record_count in counts
        ]
        return _write_days(lake, records, outcomes, now)


def land_energy(
    lake: Lake, feeds: Feeds, days: Sequence[dt.date], now: dt.datetime
) -> list[DayOutcome]:
    """Land each region's daily demand for all its cities. Failed regions are logged and skipped."""
    requests = feeds.demand_payloads.filter(is_in_dates("request_date", days))
    regions = sites.count_cities_per_region(feeds.region_map)
    region_count = regions.count()
    with cached(
        demand_responses.request_outcomes(requests).join(regions, "region_id")
    ) as responses:
        counts = _count_by_day(
            responses.filter(F.col("failure").isNull()), days, F.sum("city_count")
        )
        outcomes = [
            DayOutcome(
                ENERGY,
                day,
                response_count,
                region_count - response_count,
                record_count,
                None if record_count else NO_RECORDS,
            )
            for day, response_count, record_count in counts
        ]
        outcomes = _write_days(
            lake,
            demand_responses.energy_records(responses, feeds.region_map),
            outcomes,
            now,
        )
        if incomplete_days := [
            outcome.date for outcome in outcomes if outcome.unanswered
        ]:
            skipped = demand_responses.skipped_regions(
                responses, feeds.region_map, incomplete_days
            )
            skipped_regions(lake).append(skipped.withColumn("reported_at", F.lit(now)))
    return outcomes


LANDING_FUNCTIONS = {WEATHER: land_weather, ENERGY: land_energy}


def land(
    lake: Lake,
    feeds: Feeds,
    days: Sequence[dt.date],
    datasets: Sequence[str] = DATASETS,
) -> list[DayOutcome]:
    """Land the responses for `days`, overwriting those partitions, and record the outcomes in the landing log."""
    tasks = [
        partial(LANDING_FUNCTIONS[dataset], lake, feeds, days, utc_now())
        for dataset in datasets
    ]
    outcomes = [
        outcome
        for dataset_outcomes in run_concurrently(lake.spark, tasks)
        for outcome in dataset_outcomes
    ]
    LandingLog(lake).record("landing", outcomes)
    return outcomes


def _write_days(
    lake: Lake, records: DataFrame, outcomes: list[DayOutcome], now: dt.datetime
) -> list[DayOutcome]:
    """Write the days whose outcomes have records, and return the outcomes updated with any write failures.

    All days are written in one batch. If that fails, each day is retried separately to isolate the failures.
    """

    def try_write(days: list[dt.date]) -> str | None:
        try:
            lake.raw.land(
                outcomes[0].dataset, records.filter(is_in_dates("date", days)), now
            )
        except Exception as exc:
            logger.warning(
                "Writing %s for %s failed: %s",
                outcomes[0].dataset,
                format_date_ranges(days),
                summarize_exception(exc),
            )
            return summarize_exception(exc)
        return None

    days_to_write = [outcome.date for outcome in outcomes if outcome.records]
    if not days_to_write or not try_write(days_to_write):
        return outcomes
    errors = dict(
        zip(
            days_to_write,
            run_concurrently(
                lake.spark, [partial(try_write, [day]) for day in days_to_write]
            ),
        )
    )
    return [
        outcome.unwritten(errors[outcome.date]) if errors.get(outcome.date) else outcome
        for outcome in outcomes
    ]


def _count_by_day(
    responses: DataFrame, days: Sequence[dt.date], records: Column
) -> list[tuple[dt.date, int, int]]:
    """Collect a (date, response count, record count) tuple for each day."""
    counts_by_day = {
        day: counts
        for day, *counts in responses.groupBy("date")
        .agg(F.count("*"), records)
        .collect()
    }
    return [(day, *counts_by_day.get(day, (0, 0))) for day in sorted(set(days))]
