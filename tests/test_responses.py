"""Tests for parsing API responses and the hourly feed. All responses are synthetic."""

import json

from tests.building import (
    demand_response,
    collect_rows,
    collect_sorted_rows,
    table,
    weather_response,
)
from thermogrid.operators import demand_responses, readings, weather_responses

DATE = "2024-01-01"
STATISTICS = ("avg_demand_mwh", "max_demand_mwh", "min_demand_mwh", "hours_collected")


def get_request_outcomes(spark, *responses):
    return demand_responses.request_outcomes(
        table(spark, "demand_payloads", list(responses))
    )


def test_measure_arrays_are_padded_or_truncated_to_match_dates(spark):
    payloads = [
        weather_response(
            "short", ["2024-01-01", "2024-01-02", "2024-01-03"], ["1.5", "n/a"]
        ),
        weather_response("long", [DATE], [1, 2]),
        weather_response("no data", [DATE], [1], body="{}"),
        weather_response(
            "cut off", [DATE], [1], body='{"daily": {"time": ["2024-01-01"]'
        ),
        weather_response("refused", [DATE], [1], http_status=429),
    ]
    flattened_df = weather_responses.flatten(table(spark, "weather_payloads", payloads))
    assert collect_sorted_rows(
        flattened_df, "city", "entry_no", "temp_mean_f", "temp_max_f"
    ) == [
        ("long", 0, 1.0, None),
        ("short", 0, 1.5, None),
        ("short", 1, None, None),
        ("short", 2, None, None),
    ]


def test_null_readings_are_skipped_and_invalid_readings_fail_request(spark):
    outcomes_df = get_request_outcomes(
        spark,
        demand_response("bad", DATE, ["100", "n/a"]),
        demand_response("empty", DATE, []),
        demand_response("mixed", DATE, ["100", 200, None]),
        demand_response("tie", DATE, [1000] * 7 + [1001]),
    )
    assert collect_rows(
        outcomes_df.dropna(subset="failure"), "region_id", "failure"
    ) == [("bad", "bad_value")]
    assert collect_sorted_rows(
        outcomes_df.filter("failure IS NULL"), "region_id", *STATISTICS
    ) == [
        ("empty", None, None, None, 0),
        ("mixed", 150.0, 200.0, 100.0, 2),
        ("tie", 1000.12, 1001.0, 1000.0, 8),
    ]


def test_readings_are_limited_to_first_24_before_dropping_nulls(spark):
    data = json.loads(
        demand_response("R", DATE, [1] * 23 + ["never looked at"])["body"]
    )["response"]["data"]
    body = json.dumps(
        {"response": {"data": [*reversed(data), {"period": f"{DATE}T05", "type": "D"}]}}
    )
    outcomes_df = get_request_outcomes(spark, demand_response("R", DATE, [], body=body))
    assert collect_rows(outcomes_df, "failure", "hours_collected") == [(None, 23)]


def test_later_failure_does_not_override_successful_response(spark):
    outcomes_df = get_request_outcomes(
        spark,
        demand_response("R", DATE, [1]),
        demand_response("R", DATE, [2]),
        demand_response("R", DATE, [3], body='{"respon'),
        demand_response("R", DATE, [4], http_status=504),
    )
    assert collect_rows(outcomes_df, "failure", "avg_demand_mwh") == [(None, 2.0)]


def test_non_numeric_correction_excludes_hour_from_rollup(spark):
    feed_rows = [
        {
            "region_id": "R",
            "period": f"{DATE}T{hour}",
            "series_type": series_type,
            "value": value,
        }
        for hour, series_type, value in (
            ("00", "D", "10"),
            ("01", "D", "20"),
            ("01", "D", "n/a"),
            ("00", "F", "99"),
        )
    ]
    rollup_df = readings.daily_rollup(
        readings.hourly_demand(table(spark, "demand_readings", feed_rows))
    )
    assert collect_rows(rollup_df, *STATISTICS) == [(10.0, 10.0, 10.0, 1)]
