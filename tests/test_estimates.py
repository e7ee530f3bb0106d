"""Compare sketch estimates with exact counts, and the exact percentile with a sort-based reference."""

import random

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import get_data_dir
from thermogrid.operators.percentiles import discrete_percentile
from thermogrid.queries.definitions import build_sql
from thermogrid.sources.stored import create_local_dataframe


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return get_data_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.mark.parametrize("percent", [1, 95, 100])
def test_discrete_percentile_matches_sort_based_reference(spark, percent):
    rng = random.Random(percent)
    rows = [
        {
            "group": group,
            "value": rng.randrange(-40, 40) / 2,
            "count": rng.choice([1, 1, 7]),
        }
        for group in range(1, 40)
        for _ in range(group)
    ]
    value_counts_df = create_local_dataframe(
        spark, rows, {"group": "int", "value": "double", "count": "bigint"}
    )
    expected = {}
    for group in range(1, 40):
        values = sorted(
            row["value"]
            for row in rows
            if row["group"] == group
            for _ in range(row["count"])
        )
        expected[group] = values[(percent * len(values) + 99) // 100 - 1]
    assert (
        dict(
            discrete_percentile(
                value_counts_df, ["group"], "value", percent, bucket_width=3.0
            ).collect()
        )
        == expected
    )
