import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import at, day, collect_rows
from thermogrid.functions import dates, exact, parsing, temperature
from thermogrid.operators.inventory import date_spine
from thermogrid.sources.documents import with_document
from thermogrid.sources.stored import create_local_dataframe


def assert_maps_values(spark, column_fn, data_type: str, expected: dict) -> None:
    input_df = create_local_dataframe(
        spark, [{"value": value} for value in expected], {"value": data_type}
    )
    results = [
        result for (result,) in collect_rows(input_df.select(column_fn(F.col("value"))))
    ]
    assert dict(zip(expected, results)) == expected


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T00",
        "2024",
        "0000-01-01",
        "",
    ]
    valid = {text: text for text in ("2024-02-29", "0001-01-01", "9999-12-31")}
    assert_maps_values(
        spark, parsing.parse_day, "string", valid | dict.fromkeys([*invalid, None])
    )


def test_hour_labels_range_from_00_to_23(spark):
    invalid = [
        "2024-03-10T24",
        "2024-03-10T2",
        "2024-03-10 02",
        "2024-02-30T02",
        "2024-03-10T02:00",
    ]
    assert_maps_values(
        spark,
        parsing.label_day,
        "string",
        {"2024-03-10T23": "2024-03-10"} | dict.fromkeys(invalid),
    )


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid = {" 71.5 ": 71.5, "-3": -3.0, "+.5": 0.5, "1e3": 1000.0, "7.": 7.0}
    invalid = [
        "n/a",
        "",
        "12,480",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        ".",
        None,
    ]
    assert_maps_values(
        spark, parsing.parse_number, "string", valid | dict.fromkeys(invalid)
    )
    assert_maps_values(
        spark,
        parsing.parse_whole,
        "string",
        {"24.0": 24, "23.9": 23, "-1.5": -1, "1e12": None},
    )


def test_timestamps_parse_as_utc_regardless_of_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = {
        "2024-01-02T00:30:00.5": "2024-01-02",
        "2024-01-02T00:30:00+01:00": "2024-01-01",
        "soon": None,
    }
    assert_maps_values(
        spark,
        lambda text: dates.utc_date(parsing.parse_instant(text)),
        "string",
        expected,
    )


def test_json_object_is_rejected_only_for_syntax_errors(spark):
    # Synthetic JSON documents, intentionally malformed.
    expected = {
        '{"a": [{"b": 1}]}': '{"a":[{"b":"1"}]}',
        '{"a": [7, {"b": "x"}]}': '{"a":[null,{"b":"x"}]}',
        '{"a": 7}': "{}",
        '{"a": [], "a": [{}]}': '{"a":[{}]}',
        '{"a": 5, "c": 1, "c": 2}': "{}",
        r'{"a": [7, "{\"b\": 1}", {"b": 1, "b": "_\""}]}': r'{"a":[null,null,{"b":"_\""}]}',
        '{"a": [7, {"b": ["x"]}]}': r'{"a":[null,{"b":"[\"x\"]"}]}',
        **dict.fromkeys(
            [
                '{},"x":1',
                '{},"closed":true} <html>',
                "{}}} x",
                '1},"members":{"x":{}',
                '"{}"',
            ]
        ),
        **dict.fromkeys(
            [
                '{"a": [{"b": 1}]',
                '{"a": 7',
                "{} x",
                "{}}",
                "{},{}",
                "[{}]",
                "null",
                "{'a': []}",
                "",
                None,
            ]
        ),
    }
    input_df = create_local_dataframe(
        spark, [{"text": text} for text in expected], {"text": "string"}
    )
    parsed_df = with_document(
        input_df, F.col("text"), "struct<a: array<struct<b: string>>>"
    )
    assert dict(parsed_df.select("text", F.to_json("document")).collect()) == expected


def test_temperature_flags_and_bands_at_thresholds(spark):
    assert_maps_values(
        spark, temperature.is_hot, "double", {79.9: False, 80.0: True, None: False}
    )
    assert_maps_values(
        spark, temperature.is_cold, "double", {32.0: True, 32.1: False, None: False}
    )
    bands = {
        31.9: "Freezing",
        32.0: "Cold",
        49.9: "Cold",
        50.0: "Mild",
        69.9: "Mild",
        70.0: "Hot",
        None: None,
    }
    assert_maps_values(spark, temperature.band, "double", bands)


def test_seasons(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    assert_maps_values(
        spark,
        dates.season,
        "date",
        {dt.date(2024, month, 1): name for month, name in enumerate(seasons, 1)},
    )


def test_date_ranges_are_inclusive(spark):
    start = "2024-02-28"
    for end, expected_length in (
        ("2024-03-01", 3),
        ("2024-02-28", 1),
        ("2024-02-27", 0),
    ):
        days = dates.date_range(day(start), day(end))
        assert len(days) == expected_length
        assert [
            row.date for row in date_spine(spark, day(start), day(end)).collect()
        ] == days


def test_consecutive_days_are_formatted_as_range():
    days = map(day, ("2024-03-01", "2024-02-28", "2024-02-29", "2024-03-09"))
    assert dates.format_date_ranges(days) == "2024-02-28 to 2024-03-01, 2024-03-09"


def test_yesterday_uses_utc():
    local_time = at("2024-03-01T02:00").astimezone(dt.timezone(dt.timedelta(hours=-8)))
    assert dates.yesterday(local_time) == day("2024-02-29")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.decimals(-500, 500, places=3), min_size=1, max_size=8),
        min_size=1,
        max_size=40,
    )
)
def test_rounded_means_match_decimal_arithmetic(spark, groups):
    groups = [
        *groups,
        [Decimal("2.675")],
        [Decimal("-1.005")],
        [Decimal(1000)] * 7 + [Decimal(1001)],
    ]
    rows = [
        {"group": group_id, "value": float(value)}
        for group_id, values in enumerate(groups)
        for value in values
    ]
    value_col = F.col("value")
    grouped = create_local_dataframe(
        spark, rows, {"group": "int", "value": "double"}
    ).groupBy("group")
    for group_id, half_up, half_even in grouped.agg(
        exact.mean_half_up(value_col, 2), exact.mean_half_even(value_col, 2)
    ).collect():
        mean = sum(groups[group_id]) / len(groups[group_id])
        assert half_up == float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert half_even == float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def test_sum_cancels_to_zero_and_preserves_extreme_magnitudes(spark):
    for values, expected in (
        ([0.1, 0.2, -0.3], 0.0),
        ([1e300, 1.0], 1e300),
        ([1e-13, 1e-13], 2e-13),
        ([None], None),
    ):
        input_df = create_local_dataframe(
            spark, [{"value": value} for value in values], {"value": "double"}
        )
        assert (
            input_df.agg(exact.sum_with_zero_tolerance(F.col("value"))).first()[0]
            == expected
        )
