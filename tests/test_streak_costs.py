from tests.building import collect_sorted_rows, table, weather
from tests.costs import build_multi_city_history, measured
from thermogrid.streaming.streaks import CityStreaks


def test_days_are_shuffled_once_by_date_and_once_by_city_and_never_rewritten(
    spark, lake
):
    job = CityStreaks(lake)
    weather_df, _ = build_multi_city_history(
        spark, 50, *(f"2024-01-{day:02}" for day in range(1, 21))
    )
    with measured(spark) as initial_metrics:
        job.apply(weather_df, 0)
    late_rows = [
        weather("c0", "2024-01-15", 90.0, record_id=5000),
        weather("c0", "2024-01-18", 90.0, record_id=-1),
    ]
    with measured(spark) as incremental_metrics:
        job.apply(table(spark, "raw_weather", late_rows), 1)
    assert (
        2000 <= initial_metrics["shuffled"] < 3000
        and incremental_metrics["written"] < 50
    )
    assert collect_sorted_rows(job.result().filter("city = 'c0'")) == [
        ("c0", "2024-01-20", "moderate", 5, 1, 0)
    ]
