import pytest

from tests.building import day, list_data_files, collect_sorted_rows, table
from thermogrid.sources.workspace import spooled


def test_restore_compresses_file_and_overwrites_same_path(spark, lake):
    for mean_temp in (1.0, 2.0):
        content = (
            "["
            + ",".join([f'{{"city": "Ash", "temp_mean_f": {mean_temp}}}'] * 100)
            + "]"
        )
        raw_file = {
            "path": "raw/weather/year=2024/month=01/day=01/a.json",
            "content": content,
        }
        lake.raw.restore(table(spark, "raw_files", [raw_file]), compressed=True)
    (compressed_file,) = list_data_files(lake.raw.path)
    assert compressed_file.stat().st_size < len(content) / 5
    assert (
        collect_sorted_rows(
            lake.raw.scan([day("2024-01-01")]).records("weather"), "temp_mean_f"
        )
        == [(2.0,)] * 100
    )


def test_spool_cleanup_removes_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "thermogrid.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    unrelated_file = tmp_path / "thermogrid" / "neighbour"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with spooled(spark.range(3)) as df:
        assert df.count() == 3
    assert list_data_files(str(tmp_path)) == {unrelated_file}
