"""Exact prefix filtering to find candidate pairs of near-duplicate documents.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008. Shingles
are ordered globally, rarest first. If two documents share n shingles, each has at least n remaining
at the first shared one. Their prefixes of rare shingles must therefore overlap, and boilerplate
shared by many documents does not generate candidate pairs on its own.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.llm import batches, shingles
from thermogrid.llm.classes import find_multi_cluster_groups
from thermogrid.llm.spreading import stored, join_groups

_SLICE_BYTES = 1 << 20
_LOW_DOC_FREQUENCY = 8
_POSITIONAL_FILTER = "least(to_go, other_to_go) >= greatest(needed, other_needed)"


def rarest_shingles(sequences: DataFrame, similarity: float) -> DataFrame:
    """Materialize each document's prefix: the shingles that could be its first match with a near duplicate in another cluster.

    Expects `doc_id`, `class_id` and the `sequence` of shingle hashes. The result stays valid when clusters merge.
    """
    occurrences = _explode_shingles(sequences, similarity)
    # Shingles found in only one cluster produce no pairs. They are treated as the rarest and need no rank.
    shared = join_groups(
        occurrences,
        find_multi_cluster_groups(occurrences, "shingle"),
        "shingle",
        spread_by="doc_id",
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("n_rows"), "shingle")
    )
    return stored(
        shared.withColumn("to_go", n_remaining)
        .filter("to_go >= needed")
        .drop("n_rows"),
        "rarest-shingles",
    )


def likeliest_pairs(prefixes: DataFrame) -> DataFrame:
    """Materialize `(doc_id, other)` pairs between the documents sharing a frequent shingle and one representative.

    The representative belongs to the shingle's largest cluster and has the most remaining shingles in
    excess of its minimum overlap. Clusters merged through these pairs need no all-pairs comparison.
    """
    member = F.struct(
        (F.col("to_go") - F.col("needed")).alias("spare"),
        "doc_id",
        "class_id",
        "to_go",
        "needed",
    )
    cluster_stats = prefixes.groupBy("shingle", "class_id").agg(
        F.count("*").alias("n_rows"), F.max(member).alias("best")
    )
    largest_cluster = F.max(F.struct("n_rows", "best")).alias("host")
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        largest_cluster, F.sum("n_rows").alias("n_rows")
    )
    frequent_shingles = shingle_stats.filter(
        F.col("n_rows") > F.greatest("host.n_rows", F.lit(_LOW_DOC_FREQUENCY))
    )
    other_cols = (
        F.col(f"host.best.{name}").alias(f"other_{name}")
        for name in ("doc_id", "class_id", "to_go", "needed")
    )
    representatives = stored(
        frequent_shingles.select("shingle", "n_rows", *other_cols), "representatives"
    )
    pairs = join_groups(prefixes, representatives, "shingle", spread_by="doc_id")
    return _materialize_pairs(
        pairs.filter(f"class_id != other_class_id AND {_POSITIONAL_FILTER}"),
        "likeliest-pairs",
    )


def find_cross_cluster_pairs(prefixes: DataFrame) -> DataFrame:
    """Materialize all `(doc_id, other)` near-duplicate candidate pairs whose documents are in different clusters."""
    # For each shingle, documents in a smaller cluster probe every larger cluster that contains a possible match.
    cluster_stats = prefixes.groupBy("shingle", "class_id").agg(
        F.struct(F.count("*"), "class_id").alias("size"),
        F.max("to_go").alias("to_go"),
        F.min("needed").alias("needed"),
    )
    cluster_pairs = cluster_stats.join(
        _with_other_prefix(cluster_stats), "shingle"
    ).filter(f"other_size < size AND {_POSITIONAL_FILTER}")
    probes = cluster_pairs.select(*cluster_stats.columns, "other_class_id").join(
        _with_other_prefix(prefixes), ["shingle", "other_class_id"]
    )
    probes = probes.filter(_POSITIONAL_FILTER).select(
        "shingle", "class_id", "other_doc_id", "other_to_go", "other_needed"
    )
    return _materialize_pairs(
        prefixes.join(probes, ["shingle", "class_id"]).filter(_POSITIONAL_FILTER),
        "further-pairs",
    )


def _materialize_pairs(pairs: DataFrame, label: str) -> DataFrame:
    return stored(
        pairs.select("doc_id", F.col("other_doc_id").alias("other")).distinct(), label
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in df.columns)
    )


def _explode_shingles(sequences: DataFrame, similarity: float) -> DataFrame:
    """Return one row per occurrence-indexed `shingle`, with its document's minimum overlap in `needed`."""

    def explode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for row_slice in batches.runs(
                pc.binary_length(batch["sequence"]).to_numpy(), _SLICE_BYTES
            ):
                data, byte_offsets = batches.flatten_text_bytes(
                    batch["sequence"][row_slice]
                )
                offsets = byte_offsets // shingles.HASH_DTYPE.itemsize
                indexed_hashes = shingles.hash_with_occurrence_index(
                    data.view(shingles.HASH_DTYPE), offsets
                )
                doc_rows = (
                    batch[row_slice]
                    .drop_columns("sequence")
                    .take(batches.offsets_to_segment_ids(offsets))
                )
                yield doc_rows.append_column(
                    "shingle", pa.array(indexed_hashes.view("int64"))
                )

    min_overlap = F.ceil(
        similarity * F.length("sequence") / shingles.HASH_DTYPE.itemsize - 1e-6
    ).alias("needed")
    documents = sequences.select("doc_id", "class_id", min_overlap, "sequence")
    return documents.mapInArrow(
        explode_batches, "doc_id long, class_id long, needed long, shingle long"
    )
