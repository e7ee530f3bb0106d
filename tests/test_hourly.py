"""Edge case tests for the hourly analyses, using hand-calculated expected results."""

from pyspark.sql import DataFrame

from tests.building import day, collect_sorted_rows
from thermogrid.operators import hourly
from thermogrid.sources.stored import create_local_dataframe

FRIDAY, SATURDAY = "2025-07-11", "2025-07-12"


def build_hourly_df(spark, *rows: tuple[str, str, int, float | None]) -> DataFrame:
    schema = {
        "region_id": "string",
        "date": "date",
        "hour": "int",
        "demand_mwh": "double",
    }
    return create_local_dataframe(
        spark,
        [dict(zip(schema, (region, day(date), *rest))) for region, date, *rest in rows],
        schema,
    )


def test_interpolates_six_hour_gap_across_midnight_but_not_seven_hour_gap(spark):
    readings = [
        (FRIDAY, 20, 100.0),
        (FRIDAY, 22, None),
        (SATURDAY, 3, 170.0),
        (SATURDAY, 11, 0.0),
    ]
    gaps = collect_sorted_rows(
        hourly.interpolate_gaps(
            build_hourly_df(spark, *[("R", *reading) for reading in readings])
        ).drop("region_id")
    )
    labels = [f"{FRIDAY}T{hour}" for hour in (21, 22, 23)] + [
        f"{SATURDAY}T{hour:02}" for hour in range(11)
    ]
    interpolated = [
        (label, 6, 110.0 + 10 * step) for step, label in enumerate(labels[:6])
    ]
    assert gaps == interpolated + [(label, 7, None) for label in labels[7:]]


def test_multi_year_gap_lists_each_hour_once(spark):
    gaps_df = hourly.interpolate_gaps(
        build_hourly_df(spark, ("R", "2020-01-01", 0, 1.0), ("R", "2024-01-01", 0, 1.0))
    )
    assert gaps_df.count() == gaps_df.distinct().count() == 1461 * 24 - 1


def test_peak_and_ramp_ties_resolve_to_earliest_hour(spark):
    readings = [
        (FRIDAY, 23, -1.0),
        (SATURDAY, 0, 4.0),
        (SATURDAY, 1, 9.0),
        (SATURDAY, 2, 2.0),
        (SATURDAY, 4, 9.0),
    ]
    assert collect_sorted_rows(
        hourly.peaks_and_ramps(
            build_hourly_df(spark, *[("R", *reading) for reading in readings])
        )
    ) == [
        ("R", FRIDAY, 1, -1.0, 23, None, None, None),
        ("R", SATURDAY, 4, 9.0, 1, 6 / 9, 5.0, 0),
    ]


def test_system_peak_ties_match_decimal_arithmetic_and_tiny_demands_are_preserved(
    spark,
):
    tied_rows = [("A", FRIDAY, 1, 0.3), ("A", FRIDAY, 2, 0.1), ("B", FRIDAY, 2, 0.2)]
    tiny_demand_rows = [("A", SATURDAY, 1, 1e-13), ("A", SATURDAY, 2, 3e-13)]
    assert collect_sorted_rows(
        hourly.coincident_peak_shares(
            build_hourly_df(spark, *tied_rows, *tiny_demand_rows)
        )
    ) == [
        (FRIDAY, "A", 1, 0.3, 0.3, 1.0, 0.3),
        (SATURDAY, "A", 2, 3e-13, 3e-13, 1.0, 3e-13),
    ]


def test_load_index_is_null_when_demand_sums_to_zero(spark):
    zero_sum_rows = [
        ("Z", FRIDAY, hour, mwh) for hour, mwh in enumerate((0.1, 0.2, -0.3))
    ]
    profile_df = hourly.load_profile(
        build_hourly_df(
            spark, ("R", FRIDAY, 8, 300.0), ("R", SATURDAY, 8, 100.0), *zero_sum_rows
        )
    )
    expected = [("R", "weekday", 1.5), ("R", "weekend", 0.5)] + [
        ("Z", "weekday", None)
    ] * 3
    assert (
        collect_sorted_rows(profile_df, "region_id", "day_type", "load_index")
        == expected
    )


def test_load_duration_curve_descends_from_peak_to_minimum(spark):
    hourly_df = build_hourly_df(
        spark,
        *[("R", FRIDAY, hour, mwh) for hour, mwh in enumerate((10.0, 40.0, 20.0))],
    )
    curve = collect_sorted_rows(
        hourly.load_duration(hourly_df, step_pct=25).drop("region_id")
    )
    assert curve == [
        (25, 40.0, 1.0),
        (50, 20.0, 0.5),
        (75, 10.0, 0.25),
        (100, 10.0, 0.25),
    ]


def test_flags_outliers_beyond_eight_median_absolute_deviations(spark):
    series = {
        "R": (92, 99, 100, 100, 100, 101, 108.5),
        "constant": (5, 5, 5, 5, 5, 900, 0),
    }
    rows = [
        (region, f"2025-07-0{n}", 0, float(mwh))
        for region, values in series.items()
        for n, mwh in enumerate(values, 1)
    ]
    assert collect_sorted_rows(
        hourly.detect_outliers(build_hourly_df(spark, *rows)).drop("period")
    ) == [
        ("R", 108.5, 100.0, 1.0, "far_from_median"),
        ("constant", 0.0, 5.0, 0.0, "out_of_range"),
    ]
