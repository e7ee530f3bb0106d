"""Edge case tests for the raw data and ingestion audits, using hand-calculated expected results."""

import math

from pyspark.sql import DataFrame

from tests.building import (
    at,
    day,
    demand_response,
    energy,
    history,
    collect_sorted_rows,
    table,
    weather,
)
from thermogrid.operators import audits, inventory, reliability, runs, sites
from thermogrid.operators.city_days import union_datasets
from thermogrid.sources.stored import create_local_dataframe

FIRST, SECOND, THIRD, FOURTH = (f"2025-05-0{number}" for number in range(1, 5))


def mapped(spark, **regions: str) -> DataFrame:
    return table(
        spark,
        "region_map",
        [{"city": city, "region_id": region} for city, region in regions.items()],
    )


def test_stage_counts_include_join_fanout_and_empty_days(spark):
    wrong_partition = weather("Ash", FIRST, 1.0, folder_date=day(THIRD))
    weather_rows = [weather("Ash", FIRST, 1.0)] * 2 + [
        weather("Oak", FIRST, None),
        wrong_partition,
    ]
    assert collect_sorted_rows(
        audits.stage_counts_by_day(
            *history(spark, weather_rows, [energy("Ash", FIRST, 1.0)] * 3)
        )
    ) == [
        (FIRST, 3, 3, 2, 3, 6, None),
        (SECOND, 0, 0, 0, 0, 0, "both"),
        (THIRD, 1, 0, 1, 0, 0, "energy"),
    ]


def test_unmatched_city_day_gets_most_specific_reason(spark):
    keys = [("Ash", FIRST), ("Ash", SECOND), ("Ash", THIRD), ("ash", THIRD)]
    energy_rows = [energy("Ash", FIRST, None), energy("Oak", SECOND, -1.0)]
    assert collect_sorted_rows(
        audits.unmatched_city_days(
            *history(spark, [weather(*key, 1.0) for key in keys], energy_rows)
        )
    ) == [
        ("Ash", FIRST, "energy", "null_measure"),
        ("Ash", SECOND, "energy", "missing_record"),
        ("Ash", THIRD, "energy", "missing_day"),
        ("Oak", SECOND, "weather", "unknown_city"),
        ("ash", THIRD, "energy", "unknown_city"),
    ]


def test_fanout_audit_lists_only_inconsistent_region_days(spark):
    rows = [
        ("Ash", FIRST, 1.0),
        ("Elm", FIRST, None),
        ("Ash", SECOND, 1.0),
        ("Oak", SECOND, 2.0),
    ]
    energy_df = table(spark, "raw_energy", [energy(*row) for row in rows])
    audit_df = audits.region_fanout_audit(
        energy_df, mapped(spark, Ash="R", Elm="R", Oak="S")
    )
    assert collect_sorted_rows(audit_df) == [("R", SECOND, 2, 2, 1, 1)]


def test_record_is_late_at_three_days_and_duplicates_are_not_corrections(spark):
    on_time = weather(
        "Ash", FIRST, 1.0, record_id=1, ingested_at=at(f"{THIRD}T23:59:59")
    )
    late_rows = [
        weather("Oak", FIRST, 1.0, record_id=n, ingested_at=at(f"2025-05-0{n}"))
        for n in (4, 9)
    ]
    profile_df = audits.landing_delay_profile(
        *history(spark, [on_time, on_time, *late_rows], [])
    )
    assert collect_sorted_rows(profile_df) == [("weather", FIRST, 2, 1, 1, 2.5, 3)]


def test_city_returning_to_previous_region_has_three_membership_periods(spark):
    energy_rows = [
        energy("Ash", date, 1.0, region_id=region)
        for date, region in zip((FIRST, SECOND, THIRD, FOURTH), "NNSN")
    ]
    periods_df = audits.region_membership_history(
        table(spark, "raw_energy", energy_rows)
    )
    expected = [(FIRST, "N", 2, False), (THIRD, "S", 1, False), (FOURTH, "N", 1, True)]
    assert (
        collect_sorted_rows(periods_df, "first_date", "region_id", "days", "is_current")
        == expected
    )


def test_misspelled_name_is_matched_to_probable_city(spark):
    raw_dfs = history(
        spark, [weather(city, FIRST, 1.0) for city in ("Café", " CAFE ", "Nowhere")], []
    )
    unlisted_df = audits.find_unlisted_city_names(
        *raw_dfs, table(spark, "city_list", [{"city": "Café"}])
    )
    assert collect_sorted_rows(unlisted_df, "city", "probable_city") == [
        (" CAFE ", "Café"),
        ("Nowhere", None),
    ]


def test_demand_reconciliation_tolerates_exactly_one_percent_difference(spark):
    cases = {
        "a": (None, 24, 1.0, "missing"),
        "b": (math.nan, 1, 1.0, "implausible"),
        "c": (9.0, 23, 1.0, "short"),
        "d": (7.0, None, 7.07, "agrees"),
        "e": (7.0, 25, 7.08, "differs"),
        "f": (7.0, 24, 1e300, "differs"),
    }
    superseded = energy("other city", FIRST, 500.0, region_id="d")
    landed_rows = [
        energy(name, FIRST, case[0], region_id=name, hours_collected=case[1])
        for name, case in cases.items()
    ]
    schema = {
        "region_id": "string",
        "date": "date",
        "avg_demand_mwh": "double",
        "hours_collected": "int",
    }
    feed_df = create_local_dataframe(
        spark,
        [
            dict(zip(schema, (name, day(FIRST), case[2], 24)))
            for name, case in cases.items()
        ],
        schema,
    )
    reconciled_df = audits.reconcile_landed_demand(
        feed_df, table(spark, "raw_energy", [superseded, *landed_rows])
    )
    assert collect_sorted_rows(reconciled_df, "region_id", "verdict") == [
        (name, case[3]) for name, case in cases.items()
    ]


def test_site_join_is_case_sensitive_and_cities_sort_by_code_point(spark):
    region_map_df = mapped(spark, ash="R", Zed="R", Éze="R")
    city_list_df = table(
        spark,
        "city_list",
        [{"city": city, "lat": 1.0, "lon": 2.0} for city in ("Ash", "Zed")],
    )
    assert collect_sorted_rows(sites.site_dimension(city_list_df, region_map_df))[
        :3
    ] == [
        ("Ash", 1.0, 2.0, None, False),
        ("Zed", 1.0, 2.0, "R", True),
        ("ash", None, None, "R", False),
    ]
    assert collect_sorted_rows(sites.cities_by_region(region_map_df)) == [
        ("R", 3, ["Zed", "ash", "Éze"])
    ]


def test_partition_with_only_empty_arrays_stays_pending(spark):
    contents = {"02": "[]", "03": "[1]", "09": "[{}]"}
    raw_files = [
        {"path": f"raw/energy/year=2025/month=05/day={n}/a.json", "content": content}
        for n, content in contents.items()
    ]
    records_df = union_datasets(
        *history(
            spark, [weather("Ash", date, None) for date in (FIRST, SECOND, THIRD)], []
        )
    )
    presence_df = inventory.get_folder_presence(
        records_df, inventory.describe_files(table(spark, "raw_files", raw_files))
    )
    calendar_df = inventory.landing_calendar(presence_df, day(FIRST), day(THIRD))
    expected_pending = [("energy", FIRST, "missing"), ("energy", SECOND, "unusable")]
    assert collect_sorted_rows(inventory.pending_dates(calendar_df)) == expected_pending
    expected_plan = [
        ("energy", 3, 1, 2, FIRST, SECOND),
        ("weather", 3, 3, 0, None, None),
    ]
    assert (
        collect_sorted_rows(inventory.summarize_backfill_plan(calendar_df))
        == expected_plan
    )


def build_outcomes_with_failures(spark) -> DataFrame:
    """Build source outcomes where day 1 succeeds on retry, day 2 has no run, and day 3 fails on rerun."""
    attempts = [
        (FIRST, f"{SECOND}T06", 0),
        (FIRST, f"{SECOND}T07", 5),
        (THIRD, FOURTH, 5),
        (THIRD, "2025-05-09", 0),
    ]
    rows = [
        {
            "deployment_id": 1,
            "run_date": day(date),
            "run_ts": at(run_ts),
            "source": source,
            "records": record_count,
        }
        | {
            "duration_ms": 100 * record_count or None,
            "error": None if record_count or source == "energy" else "refused",
        }
        for date, run_ts, record_count in attempts
        for source in ("weather", "energy")
    ]
    return table(spark, "source_outcomes", rows)


def test_latest_attempt_sets_run_status_but_every_failure_raises_alarm(spark):
    attempts_df = runs.attempts(build_outcomes_with_failures(spark))
    failed_runs = collect_sorted_rows(
        runs.failed_runs(attempts_df), "run_date", "attempts", "error"
    )
    assert failed_runs == [(THIRD, 2, "refused; no records")]
    assert collect_sorted_rows(runs.monthly_success(attempts_df)) == [
        (1, FIRST, 2, 4, 1, 1, 0.5, 500.0, 1000)
    ]
    alarms = collect_sorted_rows(
        runs.daily_alarms(attempts_df), "alarm_day", "attempts", "unsuccessful"
    )
    assert alarms == [(SECOND, 2, 1), ("2025-05-09", 1, 1)]


def test_outage_is_reported_only_when_no_attempt_succeeds_for_source(spark):
    last_outcome = {
        "deployment_id": 1,
        "run_date": day(FOURTH),
        "run_ts": at("2025-05-05"),
        "source": "weather",
        "records": 1,
    }
    outages_df = runs.find_outage_periods(
        build_outcomes_with_failures(spark).union(
            table(spark, "source_outcomes", [last_outcome])
        )
    )
    assert collect_sorted_rows(outages_df.drop("deployment_id")) == [
        ("energy", SECOND, SECOND, 1, False),
        ("energy", FOURTH, FOURTH, 1, True),
        ("weather", SECOND, SECOND, 1, False),
    ]


def test_request_counts_as_recovered_after_successful_retry(spark):
    calls = [
        ("N", 429, 0),
        ("N", 200, 30),
        ("S", 200, 0),
        ("S", 500, 9),
        ("W", None, 0),
    ]
    payloads = [
        demand_response(
            region,
            FIRST,
            [1],
            http_status=status,
            fetched_at=at(f"{SECOND}T06:00:{second:02}"),
        )
        for region, status, second in calls
    ]
    payload_dfs = table(spark, "weather_payloads", []), table(
        spark, "demand_payloads", payloads
    )
    assert collect_sorted_rows(reliability.service_reliability(*payload_dfs)) == [
        ("energy", FIRST, 3, 1, 1, 5, 1, 1, 1, 0, 30.0)
    ]
