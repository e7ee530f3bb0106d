"""Test boundary cases of the city-day analyses against hand-calculated results."""

import math

import pytest
from pyspark.sql import DataFrame

from tests.building import day, collect_sorted_rows, table, weather
from thermogrid.operators import baselines, city_days, sensitivity, settled, spells
from thermogrid.sources.stored import create_local_dataframe


def build_city_days(
    spark, *rows: tuple[str, float, float], city: str = "Ash"
) -> DataFrame:
    """Build a city-day DataFrame for one city from (date, mean temperature, demand) tuples."""
    schema = {
        "city": "string",
        "region_id": "string",
        "date": "date",
        "temp_mean_f": "double",
    }
    schema |= dict.fromkeys(("avg_demand_mwh", "temp_max_f", "temp_min_f"), "double")
    records = [
        dict(zip(schema, (city, city, day(date), float(temp), float(mwh))))
        for date, temp, mwh in rows
    ]
    return city_days.with_features(create_local_dataframe(spark, records, schema))


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    assert collect_sorted_rows(result.drop("city", "region_id")) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_monthly_baselines_aggregate_across_years(spark):
    days = build_city_days(
        spark, ("2023-01-31", 10, 100), ("2024-01-01", 30, 300), ("2024-02-01", 50, 500)
    )
    assert_rows(
        baselines.monthly_baselines(days),
        (1, 2, 200, 200, 100 * math.sqrt(2), 20, 2 / 3),
        (2, 1, 500, 500, None, 50, 5 / 3),
    )


@pytest.mark.parametrize(
    ("january", "july", "ratio", "peak"),
    [
        ([1e-13], [3e-13], 3, "July"),
        ([0.15], [0.1, 0.2], 1, "January"),
        ([1000], [1000.000001], 1.000000001, "July"),
    ],
)
def test_peak_month_ignores_floating_point_error_at_any_magnitude(
    spark, january, july, ratio, peak
):
    months = {"01": january, "07": july}
    rows = [
        (f"2024-{month}-0{n}", 50, mwh)
        for month, demands in months.items()
        for n, mwh in enumerate(demands, 1)
    ]
    only_january = build_city_days(spark, ("2024-01-01", 50, 1), city="Oak")
    (row,) = baselines.january_july_contrast(
        build_city_days(spark, *rows).union(only_january)
    ).collect()
    assert (row.january_mwh, row.july_to_january, row.peak_month) == (
        january[0],
        pytest.approx(ratio, 1e-12),
        peak,
    )


def test_demand_spike_requires_seasonal_z_score_above_two(spark):
    """A single outlier among n days has a z-score of (n - 1) / sqrt(n): 2.04 for n = 6, 1.79 for n = 5."""
    winter = [(f"2024-02-0{n}", 40, 100) for n in range(1, 6)] + [
        ("2023-12-01", 10, 700)
    ]
    spring = [(f"2024-03-0{n}", 40, 100) for n in range(1, 5)] + [
        ("2024-05-31", 40, 700)
    ]
    constant_demand = [(f"2024-07-0{n}", 80, 0.1) for n in range(1, 8)]
    z = 5 / math.sqrt(6)
    spikes = baselines.detect_demand_spikes(
        build_city_days(spark, *winter, *spring, *constant_demand)
    )
    assert_rows(spikes, ("2023-12-01", "Winter", 10, 700, 200, z, -z, "cold_outlier"))


def test_extreme_days_are_compared_with_moderate_days_in_same_season(spark):
    days = build_city_days(
        spark,
        ("2024-06-01", 80, 150),
        ("2024-08-31", 79.9, 100),
        ("2024-09-01", 32, 90),
    )
    assert_rows(
        baselines.extreme_day_uplift(days),
        ("Fall", "cold", 1, 90, 0, None, None),
        ("Summer", "hot", 1, 150, 1, 100, 1.5),
    )


def test_lagged_correlation_uses_calendar_days_and_is_null_for_constant_demand(spark):
    days = build_city_days(
        spark, ("2024-01-01", 10, 300), ("2024-01-02", 20, 200), ("2024-01-04", 30, 100)
    )
    single_pairs = [("Winter", lag, 1, None) for lag in (1, 2, 3)]
    assert_rows(baselines.lagged_correlation(days), ("Winter", 0, 3, -1), *single_pairs)
    constant_demand = build_city_days(
        spark, *[(f"2024-07-0{n}", 70 + n, 0.1) for n in (1, 2, 3)]
    )
    assert_rows(
        baselines.lagged_correlation(constant_demand).filter("lag_days = 0"),
        ("Summer", 0, 3, None),
    )


def test_year_over_year_excludes_leap_day_and_unmatched_days(spark):
    earlier = [
        ("2023-02-28", 30, 100),
        ("2023-03-01", 40, 200),
        ("2023-03-02", 0, 9000),
    ]
    later = [
        ("2024-02-28", 32, 150),
        ("2024-02-29", 0, 9000),
        ("2024-03-01", 44, 300),
        ("2026-02-28", 0, 1),
    ]
    assert_rows(
        baselines.year_over_year(build_city_days(spark, *earlier, *later)),
        ("2024", 2, 225, 150, 38, 35, 1.5),
    )


def test_rolling_baseline_uses_28_day_window_and_ties_are_not_record_highs(spark):
    days = build_city_days(
        spark, ("2024-01-01", 10, 100), ("2024-01-29", 20, 100), ("2024-01-30", 30, 150)
    )
    assert_rows(
        baselines.rolling_baseline(days),
        ("2024-01-01", 100, 0, None, None, None, False),
        ("2024-01-29", 100, 1, 100, 10, 1, False),
        ("2024-01-30", 150, 1, 100, 20, 1.5, True),
    )


def test_spell_ends_at_date_gap_and_uses_earliest_peak(spark):
    cold_snap = [
        ("2024-02-28", 32, 100),
        ("2024-02-29", 20, 400),
        ("2024-03-01", 25, 400),
        ("2024-03-02", 32.1, 900),
    ]
    hot_days_with_gap = [(f"2024-07-0{n}", 80, 100) for n in (1, 2, 4, 5)]
    result = spells.heat_waves_and_cold_snaps(
        build_city_days(spark, *cold_snap, *hot_days_with_gap)
    )
    assert_rows(
        result, ("2024-02-28", "2024-03-01", "cold", 3, 20, 300, 400, "2024-02-29")
    )


def test_yearly_slopes_are_compared_with_previous_calendar_year(spark):
    def build_year_rows(year: int, heating_slope: int) -> list[tuple]:
        return [
            (f"{year}-01-01", 55, 100 + 10 * heating_slope),
            (f"{year}-04-01", 65, 100),
            (f"{year}-07-01", 85, 160),
        ]

    days = build_city_days(
        spark,
        *build_year_rows(2020, 2),
        *build_year_rows(2021, 5),
        *build_year_rows(2023, 1),
        ("2024-01-01", 60, 100),
    )
    assert_rows(
        sensitivity.yearly_trend(city_days.region_days(days)),
        ("2020", 3, 10, 20, 2, 3, None, None),
        ("2021", 3, 10, 20, 5, 3, 3, 0),
        ("2023", 3, 10, 20, 1, 3, None, None),
        ("2024", 1, 5, 0, None, None, None, None),
    )


def test_weather_normalization_removes_cold_year_effect(spark):
    """Demand is 100 plus 2 per heating and 3 per cooling degree, and the normal January has 20 heating degrees."""
    mild = [("2023-01-01", 55, 120), ("2023-07-01", 75, 130)]
    cold = [("2024-01-01", 35, 160), ("2024-07-01", 75, 130)]
    normalized = sensitivity.normalize_for_weather(
        city_days.region_days(build_city_days(spark, *mild, *cold))
    )
    assert_rows(normalized, ("2023", 2, 125, 135), ("2024", 2, 145, 135))


def test_load_shapes_use_exact_mean_temperature_and_earliest_peak(spark):
    mean_temps = {"Ash": 31.7, "Elm": 32.1, "Oak": 32.2, "Yew": 999.0}
    weather_rows = [
        weather(city, date, mean)
        for city, mean in mean_temps.items()
        for date in ("2025-01-01", "2025-01-02")
    ]
    tied_peak_load = [210 if hour in (7, 18) else 90 for hour in range(24)]
    daily_loads = [
        ("2025-01-01", tied_peak_load),
        ("2025-01-02", tied_peak_load),
        ("2025-01-02", [0] + tied_peak_load[1:]),
    ]
    demand_rows = [
        {"region_id": "R", "date": day(date), "hourly_mwh": hourly_mwh}
        for date, hourly_mwh in daily_loads
    ]
    shapes = settled.load_shape_by_temperature(
        table(spark, "settled_demand", demand_rows),
        table(spark, "raw_weather", weather_rows),
        table(
            spark,
            "region_map",
            [{"city": city, "region_id": "R"} for city in mean_temps],
        ),
    )
    assert_rows(
        shapes,
        *[
            ("Cold", hour, 1, mwh, mwh / 100, int(hour == 7))
            for hour, mwh in enumerate(tied_peak_load)
        ],
    )
