from types import SimpleNamespace

import pytest
from tests.building import (
    at,
    day,
    list_data_files,
    build_matched_history,
    collect_sorted_rows,
    table,
    weather,
)
from thermogrid.operators.city_days import with_parsed_date
from thermogrid.plans import loading
from thermogrid.session import run_concurrently, tuned
from thermogrid.sources import catalog, workspace
from thermogrid.sources.lake import Lake


def test_archive_restore_is_idempotent(spark, lake):
    partition_dir = "raw/weather/year=2026/month=01/day=01"
    # The second file is deliberately truncated, and the third is outside any date partition.
    contents = {
        f"{partition_dir}/a.json": "[\n{},\n{}\n]",
        f"{partition_dir}/b.json": "[{",
        "raw/weather/c.json": "[{}]",
    }
    archive_df = table(
        spark,
        "raw_files",
        [{"path": path, "content": text} for path, text in contents.items()],
    )
    for _ in range(2):
        lake.raw.restore(archive_df)
    assert collect_sorted_rows(lake.raw.scan().files(), "records") == [(None,), (2,)]


def test_catalog_table_discovers_new_partitions_and_prunes_by_date(spark, lake):
    december_history = build_matched_history(
        spark, ("Ash", "2024-12-14", 1.0, 1.0), ("Ash", "2024-12-31", 1.0, 1.0)
    )
    loading.load_city_days(lake.curated, *december_history)
    table_name = catalog.publish(lake.curated)
    assert spark.table(table_name).count() == 2

    loading.load_city_days(
        lake.curated, *build_matched_history(spark, ("Ash", "2025-01-02", 1.0, 1.0))
    )
    (out_of_range_file,) = list_data_files(lake.curated.folder(day("2024-12-14")))
    out_of_range_file.write_text("damaged on purpose, so that reading it would fail")
    assert catalog.publish(lake.curated) == table_name
    in_range_df = catalog.read_days(
        spark, table_name, day("2024-12-15"), day("2025-01-15")
    )
    assert collect_sorted_rows(in_range_df, "year", "month", "day") == [
        ("2024", "12", "31"),
        ("2025", "01", "02"),
    ]


def test_publish_rejects_conflicting_or_invalid_table_names(spark, lake, tmp_path):
    catalog.publish(lake.curated, "taken")
    with pytest.raises(ValueError, match="exists"):
        catalog.publish(Lake(spark, str(tmp_path / "other")).curated, "taken")
    with pytest.raises(ValueError, match="not a table name"):
        catalog.publish(lake.curated, "no such; name")


def test_scratch_lakes_get_unique_roots_under_checkpoint_dir(spark):
    first_root, second_root = (Lake.scratch(spark, "trial").root for _ in range(2))
    assert first_root != second_root and first_root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoints_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert (
        list_data_files(checkpoint_dir) - files_before and checkpointed_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_tuned_restores_session_config_after_error(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), tuned(spark):
        assert run_concurrently(
            spark, [lambda: spark.conf.get("spark.sql.adaptive.enabled")]
        ) == ["true"]
        run_concurrently(spark, [lambda: 1 / 0])
    assert spark.conf.getAll == original_conf
