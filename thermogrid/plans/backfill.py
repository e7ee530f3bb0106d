"""Resumable backfills that land the missing days in a date range.

Pending days are landed in batches, and each batch's outcomes are then appended to the landing log in
one write. A restart skips days logged as landed and overwrites partial output from an interrupted batch.
"""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.dates import date_range, is_in_date_range, utc_now
from thermogrid.operators import weather_responses
from thermogrid.plans import landing
from thermogrid.plans.landing import DayOutcome, LandingLog
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import DATASETS, ENERGY, WEATHER
from thermogrid.sources.tables import Feeds
from thermogrid.sources.workspace import cached

logger = logging.getLogger(__name__)

DAYS_PER_BATCH = 366

_PARTIAL_WRITE_MESSAGE = "the write of the day's demand failed"
_Step = Callable[[list[dt.date], dt.datetime], list[DayOutcome]]


class IncompleteFetchError(RuntimeError):
    """Raised by a bulk backfill, before landing any data, if a city has no usable range response."""


@dataclass(frozen=True)
class Backfill:
    """A backfill over a date range. `landed_before` lists days already landed but not in this lake's landing log."""

    lake: Lake
    feeds: Feeds
    start: dt.date
    end: dt.date
    landed_before: Sequence[dt.date] = ()
    days_per_step: int = DAYS_PER_BATCH

    def pending(self, dataset: str) -> list[dt.date]:
        """Return the days in the range for which the dataset has not landed."""
        all_days = date_range(self.start, self.end)
        pending_days = sorted(
            set(all_days)
            - set(self.landed_before)
            - LandingLog(self.lake).landed_days(dataset)
        )
        landed_count = len(all_days) - len(pending_days)
        logger.info(
            "Backfill of %s: %d dates, %d landed, %d pending.",
            dataset,
            len(all_days),
            landed_count,
            len(pending_days),
        )
        return pending_days

    def day_by_day(self) -> DataFrame:
        """Land both sources from single-day responses for days missing weather, and return each day's outcome.

        A day fails and stays pending if any city has no usable response or one of the day's writes fails.
        Otherwise it succeeds, even if it has no records.
        """

        def land_days(days: list[dt.date], now: dt.datetime) -> list[DayOutcome]:
            weather_outcomes = landing.land_weather(self.lake, self.feeds, days, now)
            failed = [
                outcome
                for outcome in weather_outcomes
                if outcome.unanswered or outcome.write_failed
            ]
            landed = [outcome for outcome in weather_outcomes if outcome not in failed]
            energy_outcomes = landing.land_energy(
                self.lake, self.feeds, [outcome.date for outcome in landed], now
            )
            return [
                *failed,
                *map(self._concluded, landed, energy_outcomes),
                *energy_outcomes,
            ]

        outcomes = self._run(
            "daily_backfill", WEATHER, self.pending(WEATHER), land_days
        )

        def get_dataset_value(dataset: str, column: str) -> Column:
            return F.max(F.when(F.col("dataset") == dataset, F.col(column)))

        return outcomes.groupBy("date").agg(
            get_dataset_value(WEATHER, "status").alias("status"),
            *[
                F.coalesce(get_dataset_value(dataset, "records"), F.lit(0)).alias(
                    f"{dataset}_records"
                )
                for dataset in DATASETS
            ],
            get_dataset_value(WEATHER, "error").alias("error"),
        )

    def in_bulk(self) -> DataFrame:
        """Land missing weather days from each city's range response, then their demand, and return the outcomes.

        Demand is landed even if the responses contain no weather for that day.
        """
        pending_days = self.pending(WEATHER)
        landed_energy_days = LandingLog(self.lake).landed_days(ENERGY)
        with cached(
            weather_responses.get_range_responses(
                self.feeds.weather_payloads, self.feeds.city_list
            )
        ) as responses:
            if pending_days and (
                missing_count := self.feeds.city_list.count() - responses.count()
            ):
                raise IncompleteFetchError(
                    f"{missing_count} cities have no usable range response."
                )

            def land_days(days: list[dt.date], now: dt.datetime) -> list[DayOutcome]:
                weather_outcomes = landing.land_weather_ranges(
                    self.lake, responses, days, now
                )
                energy_outcomes = landing.land_energy(
                    self.lake, self.feeds, sorted(set(days) - landed_energy_days), now
                )
                failed_days = {
                    outcome.date for outcome in energy_outcomes if outcome.write_failed
                }
                return [
                    (
                        outcome.unwritten(_PARTIAL_WRITE_MESSAGE)
                        if outcome.date in failed_days
                        else outcome
                    )
                    for outcome in weather_outcomes
                ] + energy_outcomes

            return self._run("bulk_backfill", WEATHER, pending_days, land_days)

    def energy_gaps(self) -> DataFrame:
        """Land demand for days missing it, regardless of their weather status, and return each day's outcome.

        A day fails and stays pending if no region lands.
        """
        land_days = partial(landing.land_energy, self.lake, self.feeds)
        outcomes = self._run("energy_repair", ENERGY, self.pending(ENERGY), land_days)
        column_renames = {"answered": "regions_landed", "unanswered": "regions_skipped"}
        return outcomes.select(
            "date", "status", *column_renames, "records"
        ).withColumnsRenamed(column_renames)

    def _concluded(
        self, weather_outcome: DayOutcome, energy_outcome: DayOutcome
    ) -> DayOutcome:
        """Finalize the weather outcome after attempting to land demand. It serves as the day's overall outcome."""
        if energy_outcome.write_failed:
            return weather_outcome.unwritten(_PARTIAL_WRITE_MESSAGE)
        if not weather_outcome.records and not energy_outcome.records:
            try:
                self.lake.raw.land_nothing(WEATHER, weather_outcome.date)
            except Exception as exc:
                return weather_outcome.unwritten(landing.summarize_exception(exc))
        return replace(weather_outcome, error=None)

    def _run(
        self, job: str, dataset: str, pending_days: list[dt.date], land_days: _Step
    ) -> DataFrame:
        """Land the dataset's pending days in batches. An exception fails only the days in that batch.

        Returns the job's outcomes for the date range, including those from earlier runs.
        """
        landing_log = LandingLog(self.lake)
        status_counts = Counter()
        for offset in range(0, len(pending_days), self.days_per_step):
            days = pending_days[offset : offset + self.days_per_step]
            try:
                outcomes = land_days(days, utc_now())
            except Exception as exc:
                logger.exception("The step from %s to %s failed.", days[0], days[-1])
                outcomes = [
                    DayOutcome(dataset, day, 0, 0, 0, landing.summarize_exception(exc))
                    for day in days
                ]
            landing_log.record(job, outcomes)
            status_counts.update(
                f"{outcome.dataset} {'failed' if outcome.error else 'success'}"
                for outcome in outcomes
            )
        logger.info("Finished %s: %s.", job, dict(status_counts) or "nothing to do")
        return landing_log.latest(job).filter(
            is_in_date_range(F.col("date"), self.start, self.end)
        )


def count_by_status(outcomes: DataFrame) -> DataFrame:
    """Return the number of dates and the first and last date for each `status`."""
    return outcomes.groupBy("status").agg(
        F.count("*").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
