import pytest

from tests.building import energy, history, collect_sorted_rows, weather
from tests.costs import build_multi_city_history, measured
from thermogrid.operators import by_day
from thermogrid.plans.loading import load_with_quarantine

FIRST, SECOND = "2024-01-01", "2024-01-02"


def test_records_and_record_ids_are_each_shuffled_once(spark, lake):
    with measured(spark) as metrics:
        load_with_quarantine(lake, *build_multi_city_history(spark, 500, FIRST))
    assert 2000 <= metrics["shuffled"] < 2200


@pytest.mark.parametrize("scattered", [False, True])
def test_quarantine_handles_oversized_days_and_ids_duplicated_across_dates(
    spark, lake, monkeypatch, scattered
):
    monkeypatch.setattr(by_day, "MOST_ROWS_OF_A_WHOLE_DAY", 2)
    rows = [
        weather("Ash", FIRST, 1.0),
        weather("Ash", FIRST, 2.0),
        weather("Oak", SECOND, 3.0),
    ]
    duplicate_id_rows = [weather("Oak", FIRST, 3.0, record_id=2)] * scattered
    quarantined_df = load_with_quarantine(
        lake, *history(spark, rows + duplicate_id_rows, [energy("Ash", FIRST, 7.0)])
    )
    assert collect_sorted_rows(quarantined_df, "record_id", "date", "reason") == [
        (0, FIRST, "superseded"),
        (2, SECOND, "unmatched"),
    ]
    assert collect_sorted_rows(
        lake.curated.read(), "date", "temp_mean_f", "avg_demand_mwh"
    ) == [(FIRST, 2.0, 7.0)]
