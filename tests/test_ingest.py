import json
from pathlib import Path

import pytest

from tests.building import (
    at,
    day,
    demand_response,
    feeds,
    list_data_files,
    collect_rows,
    collect_sorted_rows,
    table,
    weather_response,
)
from tests.comparing import get_data_dir
from thermogrid.operators import readings, runs
from thermogrid.plans import end_to_end, landing
from thermogrid.plans.ingest import alerts_log, ingest, metrics_log
from thermogrid.plans.run_log import RunLog
from thermogrid.queries import ingest as queries
from thermogrid.sources.schemas import DEMAND_MEASURES
from thermogrid.sources.tables import Feeds

REGIONS = {"Ash": "N", "Elm": "N", "Oak": "S"}
GOOD = "2026-03-01"
NO_WEATHER = "2026-03-02"
NOTHING = "2026-03-03"


@pytest.fixture
def responses(spark):
    return feeds(
        spark,
        REGIONS,
        [weather_response(city, [GOOD], [50]) for city in REGIONS]
        + [weather_response("Ash", [NO_WEATHER], [50])],
        [
            demand_response("N", GOOD, [10, 20]),
            demand_response("S", GOOD, ["--"]),
            demand_response("S", NO_WEATHER, [5]),
        ],
    )


def test_ingest_writes_raw_data_run_log_metrics_and_alerts(lake, responses):
    result = ingest(lake, responses, [day(GOOD), day(NO_WEATHER), day(NOTHING)])

    logged_runs = collect_sorted_rows(
        result.runs, "run_date", "status", "weather_records", "energy_records", "error"
    )
    assert logged_runs == [
        (GOOD, "SUCCESS", 3, 2, ""),
        (NO_WEATHER, "PARTIAL", 0, 1, "weather: no usable answer for 2 of 3 cities"),
        (
            NOTHING,
            "FAILED",
            0,
            0,
            "weather: no usable answer for 3 of 3 cities; energy: no records",
        ),
    ]
    assert result.retry_dates == [day(NOTHING)]
    assert sorted(
        json.loads(row.body)["status"] for row in result.summaries.collect()
    ) == ["PARTIAL", "SUCCESS"]
    assert metrics_log(lake).read().count() == 15
    alerts = collect_sorted_rows(
        alerts_log(lake).read(), "run_date", "severity", "retry"
    )
    assert alerts == [(NO_WEATHER, "WARNING", False), (NOTHING, "FAILURE", True)]

    assert lake.raw.days("weather") == [day(GOOD)]
    assert lake.raw.days("energy") == [day(GOOD), day(NO_WEATHER)]
    missing_cities = collect_sorted_rows(
        landing.unanswered_cities(lake).read(), "date", "city"
    )
    assert missing_cities == [(NO_WEATHER, "Elm"), (NO_WEATHER, "Oak")] + [
        (NOTHING, city) for city in REGIONS
    ]
    assert (GOOD, "S", "bad_value") in collect_rows(
        landing.skipped_regions(lake).read(), "date", "region_id", "reason"
    )


def test_rerun_overwrites_its_partition_and_defaults_to_yesterday(
    spark, lake, responses
):
    ingest(lake, responses, [day(GOOD), day(NO_WEATHER)], now=at("2026-03-02T06:00"))
    other_partition_files = list_data_files(
        f"{lake.raw.root('energy')}/year=2026/month=03/day=02"
    )

    revised_feeds = feeds(spark, REGIONS, [], [demand_response("S", GOOD, [7])])
    assert collect_rows(
        ingest(lake, revised_feeds, now=at("2026-03-02T09:00:00.123456")).runs,
        "run_date",
    ) == [(GOOD,)]

    assert collect_sorted_rows(RunLog(lake).read(), "run_date", "status") == [
        (GOOD, "PARTIAL"),
        (NO_WEATHER, "PARTIAL"),
    ]
    landed_rows = lake.raw.scan([day(GOOD)]).records("energy").toArrow().to_pylist()
    assert [(row["city"], row["ingested_at"]) for row in landed_rows] == [
        ("Oak", at("2026-03-02T09:00:00.123456"))
    ]
    assert (
        list_data_files(f"{lake.raw.root('energy')}/year=2026/month=03/day=02")
        == other_partition_files
        != set()
    )


def test_read_failure_in_one_source_does_not_block_the_other(lake, responses):
    def fail_weather_read(name):
        if name == "weather_payloads":
            raise OSError("storage is down")
        return responses.table(name)

    result = ingest(lake, Feeds(fail_weather_read), [day(GOOD)])
    logged_runs = collect_rows(result.runs, "status", "energy_records", "error")
    assert logged_runs == [("PARTIAL", 2, "weather: OSError: storage is down")]
    assert result.retry_dates == []


@pytest.mark.parametrize("store", ["metrics", "run_log"])
def test_ops_table_write_failure_logs_warning_and_ingest_continues(
    lake, responses, caplog, store
):
    # Create regular files at the store's directory paths so that every write to it fails.
    Path(lake.path("ops")).mkdir(parents=True)
    for name in (store, f"{store}.staging"):
        Path(lake.path("ops", name)).touch()
    result = ingest(lake, responses, [day(GOOD), day(NOTHING)])
    assert collect_sorted_rows(result.runs, "run_date", "status") == [
        (GOOD, "SUCCESS"),
        (NOTHING, "FAILED"),
    ]
    assert (result.retry_dates, result.failed_stores) == ([day(NOTHING)], [store])
    assert (
        alerts_log(lake).read().count() == 1
        and f"Writing the {store} failed" in caplog.text
    )


def test_daily_rollup_of_hourly_readings_matches_landed_region_days(spark):
    data_dir = get_data_dir("sf0.01")
    key_cols = ("region_id", "date")
    landed_df = (
        queries.energy_landing_job(spark, data_dir)
        .filter("hours_collected > 0")
        .select(*key_cols, *DEMAND_MEASURES)
    )
    rollup_df = readings.daily_rollup(
        queries.first_hours_per_day(spark, data_dir)
    ).filter("hours_collected > 0")
    assert (
        collect_sorted_rows(rollup_df)
        == collect_sorted_rows(landed_df.distinct())
        != []
    )


def test_pipeline_is_idempotent_after_interruption_between_stages(lake, responses):
    landing.land(lake, responses, [day(GOOD)])
    expected = [(city, 1, 50.0, 15.0, 15.0, 50.0) for city in ("Ash", "Elm")]
    assert collect_sorted_rows(end_to_end.profile_cities(lake, responses)) == expected
    assert collect_sorted_rows(end_to_end.profile_cities(lake, responses)) == expected


def build_attempt(
    spark, run_date: str, run_ts: str, record_count: int, error: str | None = None
):
    common_fields = {
        "deployment_id": 1,
        "run_date": day(run_date),
        "run_ts": at(run_ts),
        "duration_ms": 700,
    }
    outcomes = [
        common_fields | {"source": "weather", "records": record_count, "error": error},
        common_fields | {"source": "energy", "records": record_count},
    ]
    return runs.attempts(table(spark, "source_outcomes", outcomes))


def test_run_log_keeps_latest_attempt_regardless_of_upsert_order(spark, lake):
    run_log = RunLog(lake)
    run_log.upsert(build_attempt(spark, "2025-05-02", "2025-05-03T06:00", 50))
    other_partition_files = list_data_files(lake.path("ops", "run_log"))
    failed_rerun_df = build_attempt(spark, "2025-05-01", "2025-05-09T06:00", 0)
    for attempt_df in (
        failed_rerun_df,
        build_attempt(spark, "2025-05-01", "2025-05-02T06:00", 50),
        failed_rerun_df,
    ):
        run_log.upsert(attempt_df)

    assert collect_sorted_rows(run_log.read(), "run_date", "status") == [
        ("2025-05-01", "FAILED"),
        ("2025-05-02", "SUCCESS"),
    ]
    assert (
        collect_rows(run_log.failed(), "run_date")
        == collect_rows(run_log.lookup(day("2025-05-01")), "run_date")
        == [("2025-05-01",)]
    )
    assert (
        list_data_files(lake.path("ops", "run_log", "year=2025", "month=05", "day=02"))
        == other_partition_files
        != set()
    )


def test_alert_includes_run_date_error_and_metrics(spark):
    (alert,) = runs.alerts(
        build_attempt(spark, "2025-05-01", "2025-05-02T06:00", 37, '100% "busy"\n')
    ).collect()
    assert "WARNING" in alert.subject and "2025-05-01" in alert.subject
    assert all(
        text in alert.message
        for text in (
            "2025-05-01",
            '100% "busy"\n',
            "1400 ms",
            "37 weather",
            "37 energy",
        )
    )
