"""Exact next-byte counts per context. Frequent contexts are kept in memory and the rest in a Spark table."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.spreading import stored

BIT_SHIFTS = np.arange(7, -1, -1)
_CONTEXT_SCHEMA = pa.schema(
    {
        "context": pa.int64(),
        "bytes": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Counts:
    """Lookup table of sorted `contexts`, sorted `keys` (context index and next byte) and exclusive prefix sums `totals`.

    Bytes that share a bit prefix are contiguous, so a bit's count is the difference of two prefix sums.
    """

    contexts: np.ndarray
    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Counts":
        """Build the lookup table from `count_contexts` rows in any order."""
        table = table.sort_by("context")
        indices = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["bytes"]).to_numpy()
        )
        next_bytes, counts = (
            pc.list_flatten(table[name]).to_numpy() for name in ("bytes", "counts")
        )
        return cls(
            table["context"].to_numpy(),
            indices << 8 | next_bytes,
            np.append(0, np.cumsum(counts)),
        )

    def places(self, contexts: np.ndarray) -> np.ndarray:
        """Return the index of each context, or -1 if it is not found."""
        if not len(self.contexts):
            return np.full(contexts.shape, -1)
        indices = np.searchsorted(self.contexts, contexts)
        return np.where(
            self.contexts.take(indices, mode="clip") == contexts, indices, -1
        )

    def of_bits(self, contexts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the counts of the observed bit and of its opposite, per n-gram, bit position and context."""
        distinct, inverse = np.unique(contexts, return_inverse=True)
        indices = self.places(distinct)[inverse].reshape(contexts.shape)
        # A missing context produces keys below all stored keys, so its counts are zero.
        keys, inverse = np.unique(
            indices << 8 | ngrams[:, None] & 0xFF, return_inverse=True
        )
        base_keys = keys & ~0xFF
        midpoints = (keys[:, None] >> BIT_SHIFTS | 1) << BIT_SHIFTS
        low, high, *midpoints = self.totals[
            np.searchsorted(
                self.keys, np.column_stack([base_keys, base_keys + 256, midpoints])
            )
        ].T
        counts = np.empty((2, len(keys), 8), np.float32)
        for bit, (shift, midpoint) in enumerate(zip(BIT_SHIFTS, midpoints)):
            is_one = (keys >> shift & 1) == 1
            total = high - low
            low = np.where(is_one, midpoint, low)
            high = np.where(is_one, high, midpoint)
            counts[0, :, bit], counts[1, :, bit] = high - low, total - (high - low)
        return np.ascontiguousarray(
            counts.take(inverse.reshape(contexts.shape), axis=1).swapaxes(2, 3)
        )


def count_contexts(ngram_counts_df: DataFrame, contexts: Column) -> DataFrame:
    """Materialize one row per `context` from n-gram counts, with its next `bytes`, their `counts` and the total `n`."""
    pairs_df = ngram_counts_df.select(
        F.explode(contexts).alias("context"),
        F.col("gram").bitwiseAND(0xFF).alias("byte"),
        "n",
    )
    pairs_df = pairs_df.groupBy(
        "context", F.col("byte").cast("short").alias("byte")
    ).agg(F.sum("n").alias("n"))
    next_byte_counts = F.sort_array(F.collect_list(F.struct("byte", "n"))).alias(
        "following"
    )
    contexts_df = pairs_df.groupBy("context").agg(
        next_byte_counts, F.sum("n").alias("n")
    )
    return stored(
        contexts_df.selectExpr(
            "context", "following.byte AS bytes", "following.n AS counts", "n"
        ),
        "context-counts",
    )


def split_by_frequency(
    contexts_df: DataFrame, max_entries: int
) -> tuple[Counts, DataFrame | None]:
    """Split into in-memory frequent contexts and any rare ones, at the lowest power of two of `n` that fits `max_entries`."""
    bucket, n_entries = F.floor(F.log2("n")), 0
    for bucket_id, bucket_size in sorted(
        contexts_df.groupBy(bucket).agg(F.sum(F.size("bytes"))).collect(), reverse=True
    ):
        if (n_entries := n_entries + bucket_size) > max_entries:
            frequent_df, rare_df = (
                contexts_df.filter(condition).select(_CONTEXT_SCHEMA.names)
                for condition in (bucket > bucket_id, bucket <= bucket_id)
            )
            return Counts.of(frequent_df.toArrow()), rare_df
    return Counts.of(contexts_df.select(_CONTEXT_SCHEMA.names).toArrow()), None


def with_rare_counts(
    df: DataFrame, shard_contexts_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Union the sharded rows with the rare counts of every `context` that each `shard` needs."""
    return df.unionByName(
        shard_contexts_df.distinct().join(rare_df, "context"), allowMissingColumns=True
    )


def repartition_by_shard(df: DataFrame, n_shards: int, *sort_cols: str) -> DataFrame:
    """Repartition to one partition per `shard`, sorting any rare counts before the other rows."""
    counts_first = [F.col("context").isNull()] if "context" in df.columns else []
    return df.repartitionById(n_shards, "shard").sortWithinPartitions(
        *counts_first, *sort_cols
    )


def take_rare_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Counts | None, Iterator[pa.RecordBatch]]:
    """Return the rare counts at the start of a partition, if any, and an iterator over the remaining rows."""
    rare_batches = []
    for batch in batches:
        n_rare = (
            len(batch) - batch["context"].null_count
            if "context" in batch.schema.names
            else 0
        )
        if n_rare:
            rare_batches.append(
                batch.select(_CONTEXT_SCHEMA.names)[:n_rare].cast(_CONTEXT_SCHEMA)
            )
        if n_rare < len(batch):
            batches = chain([batch[n_rare:]], batches)
            break
    return (
        Counts.of(pa.Table.from_batches(rare_batches)) if rare_batches else None
    ), batches
