"""Helpers for balancing work across a cluster: materialization, salted joins and deterministic range partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.expressions import constant
from thermogrid.sources.workspace import new_workspace_path

BROADCAST_ROWS = 1_000_000
_MAX_SALTED_KEYS = 100_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared workspace, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_workspace_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows. Expects a narrow, fixed-width, materialized table."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    spread_by: str,
    rows_per_part: int = 100_000,
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting hot keys into buckets of about `rows_per_part` rows.

    `key_counts` is a materialized table of each key's `n_rows` in `rows`. Hot keys are salted by hashing
    the `spread_by` column, and their lookup rows are replicated to every bucket. Buckets grow beyond
    `rows_per_part` only as needed to bound the broadcast list of hot keys.
    """
    n_rows, max_key_count = key_counts.agg(F.sum("n_rows"), F.max("n_rows")).first()
    bucket_size = max(rows_per_part, (n_rows or 0) // _MAX_SALTED_KEYS)
    if (max_key_count or 0) <= bucket_size:
        return rows.join(lookup, key)
    hot_keys = key_counts.filter(F.col("n_rows") > bucket_size).select(
        key, F.ceil(F.col("n_rows") / bucket_size).alias("parts")
    )
    n_buckets = F.coalesce("parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("parts")
        )

    hashed_salt = F.pmod(F.xxhash64(spread_by), n_buckets)
    exploded_salt = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    return (
        add_salt(rows, hashed_salt)
        .join(add_salt(lookup, exploded_salt), [key, "salt"])
        .drop("salt")
    )


def join_groups(
    members: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join `members` to `groups`, a materialized, fixed-width table that includes each group's `n_rows`."""
    if groups.count() <= BROADCAST_ROWS:
        return members.join(F.broadcast(groups), key)
    return salted_join(members, groups, key, groups, spread_by)


def range_partition_id(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` below `value` using binary search. Returns 0 for null."""
    boundary_array = constant(list(boundaries), "array<long>")
    strides = constant(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(n_below: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, n_below + stride - 1) < value, n_below + stride
        ).otherwise(n_below)

    return F.aggregate(strides, F.lit(0), advance)
