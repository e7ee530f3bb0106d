"""Scalability tests for the query plans: map-side aggregation of hot keys, pruning and safe retries."""

import math
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import (
    at,
    day,
    demand_response,
    energy,
    build_matched_history,
    collect_sorted_rows,
    table,
    weather,
    weather_response,
)
from tests.comparing import assert_same_rows, get_data_dir
from thermogrid import queries
from thermogrid.operators import city_days, sites
from thermogrid.operators.nearest import NeighbourSearch
from thermogrid.operators.skew import skew_join, compute_hot_key_grids
from thermogrid.sources.schemas import TABLE_SCHEMAS
from thermogrid.sources.stored import create_local_dataframe
from thermogrid.sources.tables import read_table

QUERIES = queries.get_all_queries()
COPIES = 30_000


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Run the query and return the nodes of its final physical plan."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_exchange_row_counts(df: DataFrame) -> list[int]:
    metric_names = {
        "Exchange": "shuffleRecordsWritten",
        "BroadcastExchange": "numOutputRows",
    }
    exchanges = [
        node for node in get_executed_plan_nodes(df) if node.nodeName() in metric_names
    ]
    return [
        node.metrics().apply(metric_names[node.nodeName()]).value()
        for node in exchanges
    ]


def get_plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory) -> str:
    """Write skewed tables dominated by duplicates of a single row and return their directory."""
    hot_rows = {
        "raw_weather": weather("Alder", "2024-07-02", 90.0, record_id=10**6),
        "raw_energy": energy("Alder", "2024-07-02", 1.0, record_id=10**6),
        "weather_payloads": weather_response(
            "Alder", ["2026-03-01"], [1], fetch_id=10**6
        ),
        "demand_payloads": demand_response("N", "2026-03-01", [1], fetch_id=10**6),
        "demand_readings": {
            "reading_id": 10**6,
            "region_id": "N",
            "period": "2025-03-08T01",
            "series_type": "D",
        },
        "source_outcomes": {
            "deployment_id": 0,
            "run_date": day("2025-09-15"),
            "run_ts": at("2025-09-16"),
            "source": "energy",
        },
    }
    tables = generate_edge_case_tables(seed=3)
    for name, row in hot_rows.items():
        tables[name] += [
            tuple(row.get(column) for column in TABLE_SCHEMAS[name])
        ] * COPIES
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "demand_ranking",
        "top_extreme_days",
        "january_july_contrast",
        "temperature_response_curve",
        "landed_demand_reconciliation",
        "load_shape_by_temperature",
        "stage_counts_by_day",
        "unmatched_city_days",
        "region_fanout_audit",
        "region_membership_history",
        "weather_payload_flatten",
        "service_reliability",
        "skipped_cities",
        "coincident_peak_shares",
        "hourly_demand_outliers",
        "run_lookup",
    ],
)
def test_hot_key_duplicates_are_reduced_before_any_exchange(spark, hot_folder, name):
    assert (
        0 < max(get_exchange_row_counts(QUERIES[name](spark, hot_folder))) < COPIES / 5
    )


def test_spatial_job_input_is_deduplicated_before_shuffle(spark, hot_folder):
    """Test deduplication directly: the spatial jobs checkpoint after it, so it is absent from their final plans."""
    latest_df = city_days.get_latest_records(
        read_table(spark, hot_folder, "raw_weather")
    )
    assert 0 < max(get_exchange_row_counts(latest_df)) < COPIES / 5


def test_16x_density_adds_one_search_level_and_keeps_candidates_per_city_stable(spark):
    def measure_depth_and_candidates_per_city(num_cities: int) -> tuple[int, float]:
        cities_df = spark.range(num_cities).select(
            F.col("id").cast("string").alias("city"),
            (F.rand(1) / 10).alias("lat"),
            (F.rand(99) / 10).alias("lon"),
        )
        search = NeighbourSearch(max_km=300).fitted_to(cities_df)
        last_join = next(
            node
            for node in get_executed_plan_nodes(
                search.nearest(cities_df, cities_df, count=2)
            )
            if "Join" in node.nodeName()
        )
        return (
            search.depth,
            last_join.metrics().apply("numOutputRows").value() / num_cities,
        )

    depth, candidates = measure_depth_and_candidates_per_city(2_000)
    assert 2 <= candidates < 50
    assert measure_depth_and_candidates_per_city(32_000) == (
        depth + 1,
        pytest.approx(candidates, rel=0.2),
    )


@pytest.mark.parametrize(
    ("weather_rows", "energy_rows", "distinct"),
    [(600_000, 1, False), (1, 600_000, True), (2_500, 2_500, True)],
)
def test_row_level_join_spreads_hot_key_across_partitions(
    spark, weather_rows, energy_rows, distinct
):
    def replicate_rows(df: DataFrame, num_copies: int, measure_col: str) -> DataFrame:
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        return df.withColumn(measure_col, copy_index).withColumn(
            measure_col, F.col(measure_col) * float(distinct)
        )

    weather_df, energy_df = build_matched_history(
        spark, ("Ash", "2024-01-01", 50.0, 1.0)
    )
    joined_df = city_days.joined_rows(
        replicate_rows(weather_df, weather_rows, "temp_max_f"),
        replicate_rows(energy_df, energy_rows, "max_demand_mwh"),
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == weather_rows * energy_rows
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_skew_join_is_lazy_and_splits_every_hot_key_in_large_input(spark):
    hot_keys_df = spark.range(1200 * 300).select((-1 - F.col("id") % 1200).alias("key"))
    skewed_df = hot_keys_df.union(spark.range(2_000_000))
    job_ids_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    skew_join(skewed_df, skewed_df, ["key"])
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == job_ids_before
    assert compute_hot_key_grids(skewed_df, skewed_df, ["key"]).groupBy(
        F.expr("height * width")
    ).count().collect() == [(2, 1200)]


@pytest.mark.parametrize(
    "name",
    ["unmatched_city_days", "stage_counts_by_day"],
)
def test_audits_scan_each_table_once(spark, hot_folder, name):
    nodes = get_executed_plan_nodes(QUERIES[name](spark, hot_folder))
    assert sum(node.nodeName().startswith("Scan") for node in nodes) == 2


def test_skew_join_matches_plain_inner_join(spark):
    def build_input(value_col: str, *key_groups: tuple) -> DataFrame:
        rows = [
            {"key": key, value_col: value}
            for key, values in key_groups
            for value in values
        ]
        return create_local_dataframe(
            spark, rows, {"key": "string", value_col: "double"}
        )

    left_df = build_input(
        "a",
        ("both", [1.0] * 2001 + [None] * 7),
        ("one", range(90)),
        ("lone", [0] * 99),
        (None, [0] * 99),
    )
    right_df = build_input(
        "b",
        ("both", [math.nan] * 3 + [None, 2.0]),
        ("one", [5]),
        (None, [0] * 99),
        ("other", [1]),
    )
    left_df = left_df.union(build_input("a", ("cold", [1, 2])))
    right_df = right_df.union(build_input("b", ("cold", [3])))
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], min_pairs_per_task=10),
        left_df.join(right_df, "key").toArrow(),
    )


def test_fan_out_spreads_large_region_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    cities = [
        {"city": f"c{n}", "region_id": "big" if n > 2 else "small"} for n in range(2000)
    ]
    region_map_df = table(spark, "region_map", cities)
    region_demand_df = spark.sql(
        "SELECT explode(array('big', 'small', 'no cities')) AS region_id, 5 AS demand"
    )
    city_demand_df = sites.fan_out(region_demand_df, region_map_df, cities_per_shard=50)
    assert collect_sorted_rows(
        city_demand_df, "city", "region_id"
    ) == collect_sorted_rows(region_map_df)
    assert (
        max(
            row["count"]
            for row in city_demand_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000 / 3
    )


def test_reports_prune_unused_columns(spark):
    nodes = get_executed_plan_nodes(
        QUERIES["city_profile"](spark, get_data_dir("sf0.001"))
    )
    scans = [node for node in nodes if node.nodeName().startswith("Scan")]
    assert sorted(list(scan.requiredSchema().fieldNames()) for scan in scans) == [
        ["record_id", "city", "date", "avg_demand_mwh"],
        ["record_id", "city", "date", "temp_mean_f"],
    ]


def test_run_lookup_pushes_down_date_filter(spark):
    assert "EqualTo(run_date,2025-09-15)" in get_plan_text(
        QUERIES["run_lookup"](spark, get_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name", ["weather_payload_flatten", "skipped_cities", "raw_partition_inventory"]
)
def test_json_is_parsed_once_without_python_udfs(spark, name):
    plan = get_plan_text(QUERIES[name](spark, get_data_dir("sf0.001")))
    # Any other `from_json` call is in the fallback branch for documents that do not match their schema.
    assert (
        plan.count("(columnNameOfCorruptRecord,unparsed)") == 1 and "Python" not in plan
    )
