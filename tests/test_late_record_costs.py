import pytest

from tests.building import at, day, energy, history, collect_sorted_rows, table, weather
from tests.costs import build_multi_city_history, measured
from thermogrid.operators import by_day
from thermogrid.plans.late_records import MergedCityDays
from thermogrid.sources.stored import store


def test_records_are_shuffled_once_when_multiple_loads_update_same_month(spark, lake):
    weather_df, energy_df = build_multi_city_history(spark, 500, "2024-01-10")
    late_rows = [
        weather(
            "c0",
            "2024-01-10",
            60.0,
            record_id=1000 + n,
            ingested_at=at(f"2024-0{n}-11"),
        )
        for n in (2, 3)
    ]
    with measured(spark) as metrics:
        loads_df = MergedCityDays(lake).merge(
            weather_df.union(table(spark, "raw_weather", late_rows)), energy_df
        )
    assert collect_sorted_rows(loads_df, "updated", "table_rows") == [
        (0, 500),
        (1, 500),
        (1, 500),
    ]
    assert 1000 <= metrics["shuffled"] < 1200


def test_records_are_read_only_for_journaling_and_merging(spark, lake):
    raw_dfs = build_multi_city_history(spark, 500, "2024-01-10")
    raw_dfs = [store(df, lake.path("history", str(i))) for i, df in enumerate(raw_dfs)]
    with measured(spark) as metrics:
        loads_df = MergedCityDays(lake).merge(*raw_dfs)
    assert collect_sorted_rows(loads_df, "table_rows") == [(500,)]
    # Each of the 500 row versions is read two more times: once to count changes and once to publish it.
    assert 3000 <= metrics["read"] < 3100


@pytest.mark.parametrize(("most_rows", "routes"), [(5, [5]), (4, [0, 5])])
def test_earlier_loads_count_towards_daily_skew_threshold(
    spark, lake, monkeypatch, most_rows, routes
):
    weather_df, energy_df = build_multi_city_history(spark, 2, "2024-01-10")
    late_df = table(
        spark,
        "raw_weather",
        [weather("c0", "2024-01-10", 60.0, record_id=9, ingested_at=at("2024-02-11"))],
    )
    job = MergedCityDays(lake)
    original_versions = MergedCityDays._versions
    row_counts = []
    job.merge(weather_df, energy_df)

    def spy_on_versions(self, journal):
        row_counts.append(journal.count())
        return original_versions(self, journal)

    monkeypatch.setattr(MergedCityDays, "_versions", spy_on_versions)
    monkeypatch.setattr(by_day, "MOST_ROWS_OF_A_WHOLE_DAY", most_rows)
    assert collect_sorted_rows(
        job.merge(weather_df.union(late_df), energy_df), "updated", "table_rows"
    ) == [(0, 2), (1, 2)]
    assert row_counts == routes


def test_load_with_only_invalid_records_is_logged_and_duplicates_are_ignored(
    spark, lake
):
    valid_row = weather("Ash", "2024-01-10", 50.0, record_id=1)
    # Synthetic records, each missing either a city or a valid date.
    invalid_keys = {
        2: (None, "2024-01-10"),
        3: ("Ash", None),
        4: ("Ash", "2024-1-10"),
        5: ("Ash", "9999999-01-10"),
    }
    invalid_rows = [
        weather(
            city,
            date,
            60.0,
            record_id=month,
            folder_date=day("2024-01-10"),
            ingested_at=at(f"2024-0{month}-11"),
        )
        for month, (city, date) in invalid_keys.items()
    ]
    raw_dfs = history(
        spark,
        [valid_row, valid_row, *invalid_rows],
        [energy("Ash", "2024-01-10", 1.0, record_id=1)] * 2,
    )
    noop_loads = [(f"2024-0{month}-01", 0, 0, 0, 1) for month in invalid_keys]
    assert collect_sorted_rows(MergedCityDays(lake).merge(*raw_dfs)) == [
        ("2024-01-01", 1, 0, 0, 1),
        *noop_loads,
    ]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_loads_are_detected_when_journal_is_empty(spark, lake, grain):
    job = MergedCityDays(lake, grain)
    assert collect_sorted_rows(job.merge(*history(spark, [], []))) == []
    # Two copies of a synthetic record with a null city.
    raw_dfs = history(spark, [weather(None, "2024-01-10", 50.0, record_id=1)] * 2, [])
    raw_dfs = [store(df, lake.path("history", str(i))) for i, df in enumerate(raw_dfs)]
    for _ in range(2):
        assert collect_sorted_rows(job.merge(*raw_dfs)) == [("2024-01-01", 0, 0, 0, 0)]
    assert job.table.read().isEmpty()
