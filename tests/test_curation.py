import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    day,
    write_raw_file,
    energy,
    list_data_files,
    history,
    build_matched_history,
    collect_sorted_rows,
    stopping_at,
    weather,
)
from thermogrid.operators.city_days import city_days
from thermogrid.plans import loading
from thermogrid.plans.late_records import MergedCityDays
from thermogrid.sources.schemas import CITY_DAY_SCHEMA
from thermogrid.sources.stored import AppendOnlyTable

FIRST = "2026-01-01"
SECOND = "2026-01-02"
NINTH = "2026-01-09"


def write_raw_day(lake, date: str, mean_temp: float = 50.0, hours: int = 24) -> None:
    write_raw_file(lake, "weather", date, [weather("Ash", date, mean_temp)])
    write_raw_file(
        lake, "energy", date, [energy("Ash", date, 100.0, hours_collected=hours)]
    )


def curated(lake) -> list[tuple]:
    return collect_sorted_rows(lake.curated.read(), "date", "city", "temp_mean_f")


def test_reload_overwrites_only_in_range_partitions_with_new_rows(spark, lake):
    loading.load_city_days(
        lake.curated,
        *build_matched_history(
            spark, *[("Ash", date, 1.0, 1.0) for date in (FIRST, SECOND, NINTH)]
        ),
    )
    other_partition_files = list_data_files(lake.curated.path) - list_data_files(
        lake.curated.folder(day(FIRST))
    )
    reload_dfs = build_matched_history(
        spark, ("Oak", FIRST, 2.0, 1.0), ("Oak", NINTH, 2.0, 1.0)
    )
    for _ in range(2):
        loading.load_city_days(lake.curated, *reload_dfs, day(FIRST), day(SECOND))
        assert curated(lake) == [
            (FIRST, "Oak", 2.0),
            (SECOND, "Ash", 1.0),
            (NINTH, "Ash", 1.0),
        ]
    assert other_partition_files < list_data_files(lake.curated.path)


def test_quarantine_keeps_full_records_with_first_rejection_reason(spark, lake):
    mean_temps = [
        (None, None),
        ("Ash", None),
        ("Ash", 50.0),
        ("Elm", None),
        ("Oak", 200.0),
        ("Yew", 50.0),
    ]
    raw_dfs = history(
        spark,
        [
            weather(city, FIRST, mean_temp, precipitation_mm=7.0)
            for city, mean_temp in mean_temps
        ],
        [energy("Ash", FIRST, 1.0, record_id=9)] * 2 + [energy("Oak", FIRST, 1.0)],
    )
    quarantined_df = loading.load_with_quarantine(lake, *raw_dfs)
    assert collect_sorted_rows(
        quarantined_df, "dataset", "city", "reason", "precipitation_mm"
    ) == [
        ("energy", "Oak", "unmatched", None),
        ("weather", None, "bad_key", 7.0),
        ("weather", "Ash", "superseded", 7.0),
        ("weather", "Elm", "missing_measure", 7.0),
        ("weather", "Oak", "out_of_range", 7.0),
        ("weather", "Yew", "unmatched", 7.0),
    ]
    assert curated(lake) == [(FIRST, "Ash", 50.0)]


@pytest.fixture
def late_records(spark):
    """Build a history where January's only city-day is matched late, then updated, deleted and reinserted."""
    corrections = ((1, 50.0), (3, 50.0), (4, None), (5, 55.0))
    return history(
        spark,
        [
            weather("Ash", "2024-01-10", mean_temp, ingested_at=at(f"2024-0{month}-11"))
            for month, mean_temp in corrections
        ]
        + [weather("Ash", "2024-03-10", 60.0)],
        [
            energy("Ash", "2024-01-10", 1.0, ingested_at=at("2024-02-01")),
            energy("Ash", "2024-03-10", 2.0),
        ],
    )


LOADS = [
    ("2024-01-01", 0, 0, 0, 0),
    ("2024-02-01", 1, 0, 0, 1),
    ("2024-03-01", 1, 1, 0, 2),
    ("2024-04-01", 0, 0, 1, 1),
    ("2024-05-01", 1, 0, 0, 2),
]


def test_incremental_merge_matches_full_recompute_after_each_load(lake, late_records):
    job = MergedCityDays(lake)
    for month in range(1, 6):
        assert (
            collect_sorted_rows(
                job.merge(*late_records, through=dt.date(2024, month, 15))
            )
            == LOADS[:month]
        )
        ingested_dfs = (
            df.filter(df.ingested_at < at(f"2024-0{month + 1}-01"))
            for df in late_records
        )
        assert collect_sorted_rows(
            job.table.read(), *CITY_DAY_SCHEMA
        ) == collect_sorted_rows(city_days(*ingested_dfs))

    files_before = list_data_files(lake.root)
    assert collect_sorted_rows(job.merge(*late_records)) == LOADS
    assert list_data_files(lake.root) == files_before


def test_load_interrupted_before_logging_is_reapplied(lake, late_records):
    job = MergedCityDays(lake, grain="day")
    with stopping_at(AppendOnlyTable, "append_entries", call=3):
        job.merge(*late_records)
    assert collect_sorted_rows(job.loads.read()) == LOADS[:2]
    assert collect_sorted_rows(job.merge(*late_records)) == LOADS
    assert collect_sorted_rows(
        job.table.read(), *CITY_DAY_SCHEMA
    ) == collect_sorted_rows(city_days(*late_records))


def test_quarantine_reads_each_record_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_dfs = build_matched_history(
        spark, ("Ash", FIRST, 50.0, 1.0), ("Oak", FIRST, 200.0, 1.0)
    )
    loading.load_with_quarantine(
        lake, *(df.coalesce(1).mapInArrow(count_rows, df.schema) for df in raw_dfs)
    )
    assert rows_read.value == 4
