from itertools import product

from tests.building import (
    day,
    energy,
    list_data_files,
    history,
    collect_sorted_rows,
    weather,
)
from tests.costs import build_multi_city_history, measured
from thermogrid.operators import by_day
from thermogrid.sources.stored import store
from thermogrid.streaming.matching import RecordMatcher, union_valid_records


def test_late_record_does_not_rewrite_existing_records(spark, lake):
    job = RecordMatcher(lake)
    job.apply(
        union_valid_records(*build_multi_city_history(spark, 200, "2024-01-01")), 0
    )
    files_before = list_data_files(lake.root)
    with measured(spark) as metrics:
        job.apply(
            union_valid_records(
                *history(
                    spark, [], [energy("c0", "2024-01-01", 2.0, record_id=999)] * 2
                )
            ),
            1,
        )
    assert metrics["written"] == 2 and files_before < list_data_files(lake.root)
    assert job.result().count() == 201


def test_batch_is_read_twice_to_store_and_once_to_join(spark, lake):
    raw_dfs = build_multi_city_history(spark, 500, "2024-01-01")
    raw_dfs = [store(df, lake.path("feed", str(i))) for i, df in enumerate(raw_dfs)]
    job = RecordMatcher(lake)
    with measured(spark) as metrics:
        job.apply(union_valid_records(*raw_dfs), 0)
    assert metrics["read"] < 3100 and job.result().count() == 500


def test_stored_day_is_read_three_times_for_late_record(spark, lake):
    job = RecordMatcher(lake)
    job.apply(
        union_valid_records(*build_multi_city_history(spark, 500, "2024-01-01")), 0
    )
    with measured(spark) as metrics:
        job.apply(
            union_valid_records(
                *history(spark, [weather("c0", "2024-01-01", 60.0, record_id=999)], [])
            ),
            1,
        )
    assert metrics["read"] < 3100 and job.result().count() == 501


def test_corrections_join_once_on_days_with_and_without_duplicates(spark, lake):
    clean_date = "2024-01-01"
    duplicates_date = "2024-01-02"

    def build_batch(make_record, batch_id: int) -> list[dict]:
        duplicates = [
            make_record("Ash", duplicates_date, 1.0, record_id=10 + batch_id)
        ] * 300
        return [
            make_record("Ash", clean_date, 1.0, record_id=batch_id),
            make_record(None, clean_date, 1.0, record_id=20 + batch_id),
            *duplicates,
        ]

    job = RecordMatcher(lake)
    for batch_id in (0, 1, 1):
        job.apply(
            union_valid_records(
                *history(
                    spark, build_batch(weather, batch_id), build_batch(energy, batch_id)
                )
            ),
            batch_id,
        )
    expected = [*product((0, 1), repeat=2), *product((10, 11), repeat=2)]
    assert (
        collect_sorted_rows(job.result(), "weather_record_id", "energy_record_id")
        == expected
    )


def test_join_skips_days_with_no_possible_new_matches(spark, lake):
    unmatched_rows = [weather(f"c{i}", "2024-01-02", 50.0) for i in range(500)]
    raw_dfs = history(
        spark,
        [*unmatched_rows, weather("Ash", "2024-01-01", 50.0)],
        [energy("Ash", "2024-01-01", 1.0)],
    )
    job = RecordMatcher(lake)
    with measured(spark) as metrics:
        job.apply(union_valid_records(*raw_dfs), 0)
    assert metrics["shuffled"] < 1100 and collect_sorted_rows(job.result(), "city") == [
        ("Ash",)
    ]


def test_join_handles_invalid_and_duplicate_records_with_hot_key_on_skewed_day(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(by_day, "MOST_ROWS_OF_A_WHOLE_DAY", 100)
    first_date = "2024-01-01"
    second_date = "2024-01-02"
    skewed_date = "2024-01-03"

    def build_invalid_records(make_record) -> list[dict]:
        # Synthetic records, each with a null or invalid field that matching requires.
        return [
            make_record(None, first_date, 1.0, record_id=10),
            make_record("Ash", first_date, None, record_id=11),
            make_record("Ash", first_date, 1.0, record_id=12, ingested_at=None),
            make_record("Ash", None, 1.0, record_id=13, folder_date=day(first_date)),
            make_record(
                "Ash", "2024-1-1", 1.0, record_id=14, folder_date=day(first_date)
            ),
        ]

    def build_corrections(make_record) -> list[dict]:
        return [
            make_record("Yew", skewed_date, 1.0, record_id=100 + i) for i in range(300)
        ]

    ash_weather = weather("Ash", first_date, 50.0, record_id=1)
    oak_energy = energy("Oak", second_date, 1.0, record_id=2)
    batches = [
        (
            [ash_weather, ash_weather, *build_invalid_records(weather)],
            [oak_energy, *build_corrections(energy)],
        ),
        ([], []),
        (
            [
                ash_weather,
                weather("Oak", second_date, 50.0, record_id=2),
                *build_corrections(weather),
            ],
            [
                oak_energy,
                energy("Ash", first_date, 1.0, record_id=1),
                *build_invalid_records(energy),
            ],
        ),
    ]
    job = RecordMatcher(lake)
    for batch_id, batch in enumerate(batches):
        job.apply(union_valid_records(*history(spark, *batch)), batch_id)
    assert collect_sorted_rows(job.result().groupBy("city").count()) == [
        ("Ash", 1),
        ("Oak", 1),
        ("Yew", 90_000),
    ]
