from tests.building import list_data_files
from tests.costs import build_multi_city_history, measured
from thermogrid.plans.loading import load_city_days


def test_load_shuffles_each_record_once_and_writes_one_file_per_day(spark, lake):
    with measured(spark) as metrics:
        load_city_days(
            lake.curated,
            *build_multi_city_history(spark, 250, "2024-01-01", "2024-01-02")
        )
    assert 1000 <= metrics["shuffled"] < 1200
    assert (
        lake.curated.read().count() == 500
        and len(list_data_files(lake.curated.path)) == 2
    )
