"""Cluster linked documents using connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.spreading import stored, join_groups
from thermogrid.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each document in the materialized edges `(doc_id, other)` a `class_id`: its component's minimum ID.

    Each task first computes local components from its own edges, in bounded chunks. The distributed
    algorithm then only handles the edges between local components, which avoids large star subgraphs.
    """
    max_edges = LINKS_PER_TASK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([batch["doc_id"].to_numpy(), batch["other"].to_numpy()])
            )
            if sum(edges.shape[1] for edges in buffer) >= max_edges:
                yield _find_local_components(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(np.hstack(buffer))

    local_labels_df = stored(
        edges_df.mapInArrow(contract_edges, "doc_id long, class_id long"),
        "partial-classes",
    )
    min_labels_df = stored(
        local_labels_df.groupBy("doc_id").agg(F.min("class_id").alias("class_id")),
        "first-classes",
    )
    cluster_edges_df = local_labels_df.toDF("doc_id", "a").join(
        min_labels_df.toDF("doc_id", "b"), "doc_id"
    )
    components_df = stored(connected_components(cluster_edges_df), "components")
    labels_df = components_df.groupBy("component").agg(
        F.min("node").alias("class_id"), F.count("*").alias("n_rows")
    )
    merges_df = join_groups(
        components_df,
        stored(labels_df, "component-names"),
        "component",
        spread_by="node",
    )
    return stored(
        _relabel_clusters(
            min_labels_df, merges_df.select(F.col("node").alias("doc_id"), "class_id")
        ),
        "classes",
    )


def find_multi_cluster_groups(members_df: DataFrame, key: str) -> DataFrame:
    """Return a materialized table of the keys that span more than one `class_id`, with their row count `n_rows`."""
    has_multiple_clusters = (F.min("class_id") != F.max("class_id")).alias("mixed")
    groups_df = members_df.groupBy(key).agg(
        has_multiple_clusters, F.count("*").alias("n_rows")
    )
    return stored(groups_df.filter("mixed").drop("mixed"), f"mixed-{key}s")


def _relabel_clusters(members_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Remap each member's `class_id` by looking it up as a `doc_id` in `merges_df`. Unmatched IDs are unchanged."""
    sizes_df = members_df.groupBy("class_id").agg(F.count("*").alias("n_rows"))
    mapping_df = sizes_df.join(
        merges_df.select("doc_id", "class_id").toDF("class_id", "new_id"),
        "class_id",
        "left",
    )
    joined_df = join_groups(
        members_df, stored(mapping_df, "class-names"), "class_id", spread_by="doc_id"
    )
    return joined_df.select(
        "doc_id", F.coalesce("new_id", "class_id").alias("class_id")
    )


def _find_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Label each node with its component's minimum ID, using vectorized union-find with path compression."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"doc_id": ids, "class_id": ids[parent]})
