"""Exact and near-duplicate clustering: Order MinHash generates candidate pairs, and banded alignment verifies them.

1. Sketch every text in a single pass. Texts with identical words are mapped to their minimum ID.
2. Bucket documents whose sketches match in a band. Each is aligned only against the bucket's
   minimum ID, so a bucket of n near-duplicates costs n alignments.
3. A bucket is unresolved if its remaining members span multiple clusters: they may share only a
   passage, or fall below the similarity threshold. These members are not paired by bucket. The exact
   filter in `rare_shingles` selects the few pairs that could still match, and those are aligned.
   In large groups, each document is first compared with one representative, which merges most clusters early.

Any two near-duplicates that share a bucket therefore end up in the same cluster, regardless of bucket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from thermogrid.llm import batches, shingles
from thermogrid.llm.classes import find_connected_components, find_multi_cluster_groups
from thermogrid.llm.corpus import select_texts
from thermogrid.llm.order_minhash import OrderMinHash
from thermogrid.llm.rare_shingles import (
    likeliest_pairs,
    find_cross_cluster_pairs,
    rarest_shingles,
)
from thermogrid.llm.spreading import (
    broadcast_if_small,
    salted_join,
    stored,
    join_groups,
)

ALIGNMENTS_PER_PARTITION = 64
_SLICE_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per document with `class_id`, the minimum ID in its cluster, and `kept`, true for that ID.

    Clusters are the connected components of near-duplicate pairs. Null, empty and blank texts are
    duplicates of each other. A text of fewer than five words is a single shingle, so it only matches
    exact duplicates. Texts are compared in full. Rows sharing an ID count as one document, represented
    by one of their texts; rows with a null ID are ignored. Empty input returns no rows.
    """
    id_counts, clusters = _cluster_documents(docs, method)
    cluster_id = F.coalesce("class_id", "doc_id")
    joined = id_counts.select("doc_id").join(
        broadcast_if_small(clusters), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus null-ID rows, preserving all columns."""
    id_counts, clusters = _cluster_documents(docs, method)
    duplicate_ids = clusters.filter("doc_id != class_id").select("doc_id")
    deduplicated = _deduplicate_by_id(docs, id_counts).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the row count (`n_rows`) per document ID and the cluster assignments of documents with duplicates."""
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    id_counts = stored(
        texts.groupBy("doc_id").agg(F.count("*").alias("n_rows")), "document-ids"
    )
    texts = _deduplicate_by_id(texts, id_counts)
    sketches = stored(_compute_sketches(texts, method), "sketches")
    exact_edges = stored(
        _link_by_shared_key(sketches, "digest")
        .filter("doc_id != other")
        .select("doc_id", "other"),
        "exact-copies",
    )
    unique_sketches = sketches.join(
        broadcast_if_small(exact_edges), "doc_id", "left_anti"
    )
    members = stored(
        _link_by_shared_key(
            unique_sketches.select("doc_id", F.explode("keys").alias("bucket")),
            "bucket",
        ),
        "buckets",
    )

    candidate_pairs = stored(
        members.select("doc_id", "other").distinct(), "first-pairs"
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_pairs), "doc_id", "left_semi"
    )
    sequences = stored(_compute_shingle_sequences(candidate_texts, method), "sequences")
    near_edges = stored(
        _aligned(candidate_pairs.filter("doc_id != other"), sequences, method),
        "first-links",
    )
    unresolved = _find_unresolved_members(
        members.filter("doc_id != other"), find_connected_components(near_edges)
    )
    if not unresolved.isEmpty():
        rare_shingles = rarest_shingles(
            sequences.join(broadcast_if_small(unresolved), "doc_id"), method.similarity
        )
        if not (likely_pairs := likeliest_pairs(rare_shingles)).isEmpty():
            near_edges = near_edges.union(
                stored(_aligned(likely_pairs, sequences, method), "likeliest-links")
            )
            rare_shingles = stored(
                _with_cluster_id(
                    rare_shingles.drop("class_id"),
                    find_connected_components(near_edges),
                ),
                "merged-shingles",
            )
        near_edges = near_edges.union(
            stored(
                _aligned(find_cross_cluster_pairs(rare_shingles), sequences, method),
                "further-links",
            )
        )
    return id_counts, find_connected_components(exact_edges.union(near_edges))


def _deduplicate_by_id(rows: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ID. Only rows with duplicate IDs are shuffled."""
    duplicate_ids = id_counts.filter("n_rows > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids)
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return rows.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(batch_iter, _SLICE_BYTES):
            hashes, offsets = shingles.hash_shingles(batch["text"], method.width)
            digests = [
                xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
            keys = method.band_keys(hashes, offsets)
            key_lists = pa.ListArray.from_arrays(
                np.arange(len(offsets)) * method.bands, keys.ravel()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "keys": key_lists}
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, keys array<long>"
    )


def _compute_shingle_sequences(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def shingle_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(batch_iter, _SLICE_BYTES):
            hashes, offsets = shingles.hash_shingles(batch["text"], method.width)
            sequences = batches.from_bytes(
                hashes.view(np.uint8), offsets * shingles.HASH_DTYPE.itemsize
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "sequence": sequences.cast(pa.binary())}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, sequence binary")


def _link_by_shared_key(rows: DataFrame, key: str) -> DataFrame:
    """Return documents that share a key with another document, with the key's minimum ID as `other`."""
    rows = rows.select(key, "doc_id")
    groups = (
        rows.groupBy(key)
        .agg(F.min("doc_id").alias("other"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return join_groups(
        rows, stored(groups, f"shared-{key}s"), key, spread_by="doc_id"
    ).drop("n_rows")


def _aligned(pairs: DataFrame, sequences: DataFrame, method: OrderMinHash) -> DataFrame:
    """Filter materialized candidate pairs to near-duplicates. The join is salted to handle skew on `other`."""

    def as_hashes(sequence: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(sequence.as_buffer(), shingles.HASH_DTYPE)

    def verify_pairs(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            pair_hashes = [
                map(as_hashes, batch[column]) for column in ("sequence", "against")
            ]
            yield batch.select(["doc_id", "other"]).filter(
                pa.array(map(method.are_near, *pair_hashes), pa.bool_())
            )

    pair_counts = stored(
        pairs.groupBy("other").agg(F.count("*").alias("n_rows")), "partner-counts"
    )
    right = sequences.toDF("other", "against").join(
        broadcast_if_small(pair_counts), "other", "left_semi"
    )
    left = sequences.join(broadcast_if_small(pairs), "doc_id")
    joined = salted_join(
        left,
        right,
        "other",
        pair_counts,
        spread_by="doc_id",
        rows_per_part=ALIGNMENTS_PER_PARTITION,
    )
    return joined.mapInArrow(verify_pairs, "doc_id long, other long")


def _with_cluster_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(classes), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return `doc_id` and `class_id` for members of buckets that span multiple clusters."""
    members = _with_cluster_id(members.select("bucket", "doc_id"), classes)
    unresolved = join_groups(
        members,
        find_multi_cluster_groups(members, "bucket"),
        "bucket",
        spread_by="doc_id",
    )
    return stored(unresolved.select("doc_id", "class_id").distinct(), "unsettled")
