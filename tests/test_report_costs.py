import pytest

from tests.building import (
    day,
    energy,
    history,
    collect_rows,
    collect_sorted_rows,
    weather,
)
from tests.costs import build_multi_city_history, measured
from thermogrid.operators import reports
from thermogrid.plans import loading, reporting
from thermogrid.session import TASK_BYTES


def test_task_size_limit_applies_only_to_sorted_detail_reports(
    spark, lake, monkeypatch
):
    original_store = reporting.store
    size_limited_reports = set()

    def spy_store(df, path, **options):
        if spark.conf.get("spark.sql.files.maxPartitionBytes") == str(TASK_BYTES):
            size_limited_reports.add(path.rpartition("/")[2])
        return original_store(df, path, **options)

    monkeypatch.setattr(reporting, "store", spy_store)
    loading.load_city_days(
        lake.curated, *build_multi_city_history(spark, 5, "2024-01-01")
    )
    assert (
        collect_sorted_rows(reporting.run_reports(lake), "result_rows")
        == [(0,)] * 2 + [(5,)] * 6
    )
    assert size_limited_reports == {
        "demand_ranking",
        "days_by_temperature",
        "extreme_weather_days",
    }


def test_summaries_share_one_scan_and_top_days_reuse_detail_report(spark, lake):
    mean_temps = {f"c{i}": 50.0 if i else 90.0 for i in range(500)}
    weather_rows = [
        weather(city, "2024-01-01", mean) for city, mean in mean_temps.items()
    ]
    loading.load_city_days(
        lake.curated,
        *history(
            spark,
            weather_rows,
            [energy(city, "2024-01-01", 1.0) for city in mean_temps],
        ),
    )
    with measured(spark) as metrics:
        counts_df = reporting.run_reports(lake)
    # Each of the three detail reports scans the table twice to sort it; the four summaries share one scan.
    assert 7 * 500 <= metrics["read"] < 7 * 500 + 100
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_stored_reports_match_direct_computation_on_edge_cases(spark, lake):
    # Synthetic data: both threshold values, a null mean and a null city, each duplicated.
    city_temps = (
        list(
            enumerate(
                {"Ash": 80.0, "Elm": 32.0, "Oak": 50.0, "Yew": None, None: 90.0}.items()
            )
        )
        * 2
    )
    id_offsets = {"2023-12-31": 0, "2024-01-01": 10}
    source_dfs = history(
        spark,
        [
            weather(city, date, mean, record_id=id_offsets[date] + n)
            for date in id_offsets
            for n, (city, mean) in city_temps
        ],
        [
            energy(city, date, 1.5, record_id=id_offsets[date] + n)
            for date in id_offsets
            for n, (city, _) in city_temps
        ],
    )
    loading.load_city_days(lake.curated, *source_dfs)
    report_counts = collect_rows(reporting.run_reports(lake))
    assert [name for name, _, _ in report_counts] == [
        report.__name__ for report in reports.STANDARD_REPORTS
    ]
    assert [row[1:] for row in report_counts] == [
        (6, 3),
        (6, 3),
        (3, 3),
        (4, 2),
        (3, 3),
        (3, 3),
        (4, 2),
        (6, 3),
    ]
    for report in reports.STANDARD_REPORTS:
        stored_df = spark.read.parquet(lake.path("reports", report.__name__))
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            report(lake.curated.read())
        )


def test_summaries_match_for_preaggregated_and_daily_input(spark):
    # Synthetic data: rounding ties, a mean just below a tie, null values and cities, duplicates and overflowing sums.
    city_values = {
        "Ash": [0.05] * 1999 + [0.049999999999999996],
        "Elm": [0.1, 0.2, None, -0.1, 0.4, 0.15],
        "Fir": [9e14] * 6000,
        "Oak": [None, None],
        "Yew": [1e20, 1.5, 2.5, 4.0],
        "Box": [9e13, 9e13, 9e13 + 1.5],
        None: [1.0, 2.0],
    }
    dates = [
        day(date)
        for date in (
            "2023-01-31",
            "2023-12-31",
            "2024-01-01",
            "2024-07-01",
            "2024-07-01",
        )
    ] + [None]
    rows = [
        (city, dates[n % 6], value, value)
        for city in city_values
        for n, value in enumerate(city_values[city])
    ]
    days_df = spark.createDataFrame(
        rows, "city string, date date, temp_mean_f double, avg_demand_mwh double"
    )
    for input_df in (days_df, days_df.limit(0)):
        for report in reports.SUMMARY_REPORTS:
            expected = collect_rows(report(input_df))
            if report is reports.city_profile:
                # This report's means are unrounded, so their last digits depend on summation order.
                expected = [
                    tuple(
                        (
                            pytest.approx(value, rel=1e-12)
                            if isinstance(value, float)
                            else value
                        )
                        for value in row
                    )
                    for row in expected
                ]
            assert (
                collect_rows(report(reports.season_totals(input_df), condensed=True))
                == expected
            )
