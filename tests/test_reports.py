"""Check the standard reports, including row order, against hand-computed results for eight city-days."""

import pytest

from tests.building import energy, history, collect_rows, collect_sorted_rows, weather
from thermogrid.operators import reports
from thermogrid.operators.city_days import city_days
from thermogrid.plans import loading, reporting

DAYS = [
    ("Northam", "2023-01-15", 38.0, 24.0, 32.0, 80000.0),
    ("Northam", "2023-07-15", 90.0, 70.0, 80.0, 95000.0),
    ("Northam", "2023-12-31", 35.0, 20.0, 31.9, 82002.0),
    ("Northam", "2024-02-29", 58.0, 41.0, 50.0, 70000.0),
    ("Southby", "2023-01-15", 60.0, 41.0, 49.9, 42000.0),
    ("Southby", "2023-07-15", 101.3, 80.1, 90.5, 71000.0),
    ("Southby", "2023-10-01", 79.0, 62.0, 70.0, 50000.0),
    ("Southby", "2024-04-01", None, 70.0, 79.9, 45000.0),
]


@pytest.fixture(scope="module")
def records(spark):
    weather_rows = [
        weather(city, date, mean, temp_max_f=hi, temp_min_f=lo)
        for city, date, hi, lo, mean, _ in DAYS
    ]
    energy_rows = [energy(city, date, demand) for city, date, *_, demand in DAYS]
    # Days that must be dropped: a null on either side, no join match, or a valid value superseded by an invalid one.
    mean_temps = ((1, None), (2, 60.0), (3, 60.0), (5, 60.0), (5, -999.0))
    weather_rows += [
        weather("Northam", f"2023-05-0{n}", mean) for n, mean in mean_temps
    ]
    energy_rows += [
        energy("Northam", f"2023-05-0{n}", mwh)
        for n, mwh in ((1, 1.0), (2, None), (4, 1.0), (5, 1.0))
    ]
    return history(spark, weather_rows, energy_rows)


@pytest.fixture(scope="module")
def days(records):
    return city_days(*records)


def get_day_numbers(df) -> list[int]:
    return [
        [row[:2] for row in DAYS].index(key) + 1
        for key in collect_rows(df, "city", "date")
    ]


def test_demand_ranking(days):
    ranking_df = reports.demand_ranking(days)
    assert get_day_numbers(ranking_df) == [2, 3, 1, 6, 4, 7, 8, 5]
    assert [row.temp_range_f for row in ranking_df.collect()] == [
        20.0,
        15.0,
        14.0,
        21.2,
        17.0,
        17.0,
        None,
        19.0,
    ]


def test_days_by_temperature(days):
    report_df = reports.days_by_temperature(days)
    assert get_day_numbers(report_df) == [3, 1, 5, 4, 7, 8, 2, 6]
    assert [row.temp_category for row in report_df.collect()] == [
        "Freezing",
        "Cold",
        "Cold",
        "Mild",
    ] + ["Hot"] * 4


def test_city_profiles(days):
    assert collect_rows(reports.city_profile(days)) == [
        ("Northam", pytest.approx(48.475), 81750.5, 95000.0, 31.9),
        ("Southby", pytest.approx(72.575), 52000.0, 71000.0, 49.9),
    ]
    assert collect_rows(reports.city_profile_rounded(days)) == [
        ("Northam", 48.5, 81751.0, 95000.0, 31.9),
        ("Southby", 72.6, 52000.0, 71000.0, 49.9),
    ]


def test_extreme_days(days):
    assert get_day_numbers(reports.extreme_weather_days(days)) == [3, 2, 6, 1]
    assert get_day_numbers(reports.top_extreme_days(days)) == [2, 3, 1, 6]
    assert collect_rows(reports.top_extreme_days(days, 2), "temp_category") == [
        ("Hot (≥80°F)",),
        ("Cold (≤32°F)",),
    ]


def test_seasonal_demand(days):
    assert collect_rows(reports.seasonal_demand(days)) == [
        ("Northam", "Summer", 95000.0, 80.0),
        ("Northam", "Winter", 77334.0, 38.0),
        ("Southby", "Summer", 71000.0, 90.5),
        ("Southby", "Fall", 50000.0, 70.0),
        ("Southby", "Spring", 45000.0, 79.9),
        ("Southby", "Winter", 42000.0, 49.9),
    ]


def test_annual_demand(days):
    assert collect_rows(reports.annual_demand(days)) == [
        ("Northam", "2023", 85667.0, 3),
        ("Northam", "2024", 70000.0, 1),
        ("Southby", "2023", 54333.0, 3),
        ("Southby", "2024", 45000.0, 1),
    ]


def test_run_reports_overwrites_existing_output(lake, records, days):
    days.limit(1).write.parquet(lake.path("reports", "city_profile"))
    loading.load_city_days(lake.curated, *records)
    reporting.run_reports(lake)
    for report in reports.STANDARD_REPORTS:
        assert collect_sorted_rows(
            lake.spark.read.parquet(lake.path("reports", report.__name__))
        ) == collect_sorted_rows(report(days))
