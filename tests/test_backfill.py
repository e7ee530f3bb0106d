from dataclasses import replace

import pytest

from tests.building import (
    day,
    demand_response,
    feeds,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
    weather_response,
)
from thermogrid.plans import landing
from thermogrid.plans.backfill import Backfill, IncompleteFetchError, count_by_status
from thermogrid.plans.landing import LandingLog
from thermogrid.sources.raw_zone import RawZone

REGIONS = {"Ash": "N", "Oak": "S"}
DATES = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


@pytest.fixture
def backfill(spark, lake) -> Backfill:
    """Build a backfill where day 1 has landed and day 3 lacks Oak's single-day response and all demand responses."""
    weather_keys = [
        (city, date)
        for city in REGIONS
        for date in DATES
        if (city, date) != ("Oak", DATES[2])
    ]
    daily_responses = [
        weather_response(city, [date], [50]) for city, date in weather_keys
    ]
    range_responses = [weather_response(city, DATES[:3], [1, 2, 3]) for city in REGIONS]
    demand_responses = [
        demand_response("N", date, [10]) for date in DATES if date != DATES[2]
    ]
    responses = feeds(
        spark, REGIONS, daily_responses + range_responses, demand_responses
    )
    return Backfill(
        lake, responses, day(DATES[0]), day(DATES[-1]), [day(DATES[0])], days_per_step=2
    )


def landed(lake) -> list[tuple]:
    return collect_sorted_rows(lake.raw.scan().records(), "dataset", "date", "city")


def test_daily_backfill_records_failed_date_and_continues(backfill, lake):
    outcomes_df = backfill.day_by_day()
    assert collect_sorted_rows(outcomes_df) == [
        (DATES[1], "success", 2, 1, None),
        (DATES[2], "failed", 0, 0, "no usable answer for 1 of 2 cities"),
        (DATES[3], "success", 2, 1, None),
    ]
    assert collect_sorted_rows(count_by_status(outcomes_df), "status", "dates") == [
        ("failed", 1),
        ("success", 2),
    ]

    files_before = list_data_files(lake.raw.path)
    assert collect_sorted_rows(backfill.day_by_day()) == collect_sorted_rows(
        outcomes_df
    )
    assert list_data_files(lake.raw.path) == files_before
    assert backfill.pending("weather") == [day(DATES[2])]


def test_bulk_lands_only_pending_dates_and_allows_demand_without_weather(
    backfill, lake
):
    backfill.in_bulk()
    expected_energy = [("energy", DATES[1], "Ash"), ("energy", DATES[3], "Ash")]
    assert landed(lake) == expected_energy + [
        ("weather", date, city) for date in DATES[1:3] for city in REGIONS
    ]

    files_before = list_data_files(lake.raw.path)
    backfill.in_bulk()
    assert list_data_files(lake.raw.path) == files_before


def test_bulk_lands_nothing_if_a_city_has_no_range_response(spark, backfill, lake):
    responses = feeds(
        spark,
        REGIONS,
        [weather_response("Ash", DATES, [1] * 4)],
        [demand_response("N", DATES[1], [1])],
    )
    with pytest.raises(IncompleteFetchError):
        replace(backfill, feeds=responses).in_bulk()
    assert landed(lake) == []


def test_interrupted_repair_resumes_and_rewrites_uncommitted_files(backfill, lake):
    with stopping_at(LandingLog, "record", call=2):
        backfill.energy_gaps()
    committed_files = list_data_files(
        f"{lake.raw.root('energy')}/year=2024/month=01/day=02"
    )
    (uncommitted_file,) = list_data_files(lake.raw.path) - committed_files
    # Truncate the file to simulate an interrupted write.
    uncommitted_file.write_text('{"city": "A')
    assert backfill.pending("energy") == [day(DATES[2]), day(DATES[3])]

    assert collect_sorted_rows(backfill.energy_gaps()) == [
        (DATES[1], "success", 1, 1, 1),
        (DATES[2], "failed", 0, 2, 0),
        (DATES[3], "success", 1, 1, 1),
    ]
    assert landed(lake) == [("energy", DATES[1], "Ash"), ("energy", DATES[3], "Ash")]
    assert committed_files < list_data_files(lake.raw.path)


def test_step_exception_is_recorded_and_next_step_runs(backfill, monkeypatch):
    original_land_weather = landing.land_weather

    def fail_first_step(lake, feeds, days, now):
        if day(DATES[1]) in days:
            raise OSError("storage is down")
        return original_land_weather(lake, feeds, days, now)

    monkeypatch.setattr(landing, "land_weather", fail_first_step)
    expected_failures = [
        (date, "failed", 0, 0, "OSError: storage is down") for date in DATES[1:3]
    ]
    assert collect_sorted_rows(backfill.day_by_day()) == [
        *expected_failures,
        (DATES[3], "success", 2, 1, None),
    ]


def test_partial_write_fails_only_that_date_and_succeeds_on_retry(
    backfill, lake, monkeypatch
):
    original_land = RawZone.land
    backfill = replace(backfill, days_per_step=10)

    def fail_energy_write_for_one_day(zone, dataset, records, now):
        if dataset == "energy" and not records.filter(f"date = '{DATES[1]}'").isEmpty():
            raise OSError("disk full")
        original_land(zone, dataset, records, now)

    with monkeypatch.context() as patch:
        patch.setattr(RawZone, "land", fail_energy_write_for_one_day)
        outcomes = collect_sorted_rows(
            backfill.day_by_day(), "status", "weather_records", "energy_records", "date"
        )
    assert outcomes == [
        ("failed", 0, 0, DATES[1]),
        ("failed", 0, 0, DATES[2]),
        ("success", 2, 1, DATES[3]),
    ]
    committed_files = {
        path for path in list_data_files(lake.raw.path) if path.parent.name == "day=04"
    }
    assert (DATES[1], "success", 2, 1, None) in collect_sorted_rows(
        backfill.day_by_day()
    )
    assert (
        len(committed_files) == 2
        and committed_files < list_data_files(lake.raw.path)
        and len(landed(lake)) == 6
    )


def test_logs_backfill_plan_and_status_counts(backfill, caplog):
    with caplog.at_level("INFO", "thermogrid"):
        backfill.energy_gaps()
    assert "Backfill of energy: 4 dates, 1 landed, 3 pending." in caplog.messages
    assert (
        "Finished energy_repair: {'energy success': 2, 'energy failed': 1}."
        in caplog.messages
    )
