"""Skew-resistant joins that preserve duplicate matches while distributing hot keys across the cluster.

Spark splits skewed joins based on input size in bytes, so it can miss two cases: duplicate rows, which
compress to almost nothing, and keys repeated on both sides, which inflate only the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PAIRS_PER_TASK = 50_000

_MIN_SHARE = 1e-6
_COPIES_PER_CHUNK = 1000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_pairs_per_task: int = MIN_PAIRS_PER_TASK,
) -> DataFrame:
    """Return the same rows as `left.join(right, keys)`, salting hot keys. Evaluation is lazy.

    Each hot key's cross product is partitioned into a grid of tasks: each left row is replicated across
    one grid row and each right row across one grid column. All other keys use a regular join.
    """
    keys = list(keys)
    num_tasks = _get_shuffle_partitions(left)
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    grids = F.broadcast(compute_hot_key_grids(left, right, keys, min_pairs_per_task))
    is_hot_key = F.xxhash64(*keys) == F.col("key_hash")
    height = F.col("height")
    width = F.col("width")

    def salt_hot_keys(df: DataFrame, side: str) -> DataFrame:
        num_salts, num_replicas = (height, width) if side == "left" else (width, height)
        salt_cols = {
            "own": F.pmod(F.hash(*df.columns, "bundle"), num_salts),
            "other": F.explode(F.sequence(F.lit(0), num_replicas - 1)),
        }
        row, column = map(
            F.col, ("own", "other") if side == "left" else ("other", "own")
        )
        task = (
            F.pmod(
                F.col("key_hash") % num_tasks + row * width + column, F.lit(num_tasks)
            )
            .cast("int")
            .alias("task")
        )
        hot_rows = df.join(grids, is_hot_key)
        chunks = _split_into_chunks(
            hot_rows.groupBy(*hot_rows.columns).count(), F.col("count")
        ).withColumns(salt_cols)
        copies = F.col("copies").alias(f"{side}_copies")
        return chunks.select(*df.columns, copies, task).repartitionById(
            num_tasks, "task"
        )

    unsalted = left.join(grids, is_hot_key, "left_anti").join(
        right.join(grids, is_hot_key, "left_anti"), keys
    )
    salted = (
        salt_hot_keys(left, "left")
        .hint("merge")
        .join(salt_hot_keys(right, "right"), ["task", *keys])
    )
    exploded = salted.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.col("left_copies") * F.col("right_copies"))),
    )
    return unsalted.unionByName(exploded.select(*unsalted.columns))


def compute_hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_pairs_per_task: int = MIN_PAIRS_PER_TASK,
) -> DataFrame:
    """Return the grid `height` and `width` for each `key_hash` whose pair count exceeds the per-task target.

    Keys are counted exactly, so no hot key is missed. The per-task target is at least one millionth
    of the total pair count across hot keys, which caps the result at one million rows.
    """
    hashes = left.select(
        F.xxhash64(*keys).alias("key_hash"), F.lit(True).alias("is_left")
    )
    hashes = hashes.union(right.select(F.xxhash64(*keys), F.lit(False)))
    # Count at least one row per side: an unmatched key produces no pairs but can still overload a join task.
    sides = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    counts = [
        F.greatest(F.count_if(on_side), F.lit(1)).cast("double").alias(side)
        for side, on_side in sides.items()
    ]
    num_pairs = F.col("left") * F.col("right")
    candidates = (
        hashes.groupBy("key_hash").agg(*counts).filter(num_pairs > min_pairs_per_task)
    )
    pairs_per_task = candidates.agg(
        F.greatest(F.sum(num_pairs) * _MIN_SHARE, F.lit(min_pairs_per_task))
    ).scalar()

    cells = F.least(
        F.ceil(num_pairs / F.col("per_task")), F.lit(_get_shuffle_partitions(left))
    )
    height = F.least(
        F.greatest(F.round(F.sqrt(cells * F.col("left") / F.col("right"))), F.lit(1)),
        cells,
    )
    hot_keys = candidates.withColumn("per_task", pairs_per_task).filter(
        num_pairs > F.col("per_task")
    )
    return hot_keys.select(
        "key_hash",
        height.cast("int").alias("height"),
        (cells / height).cast("int").alias("width"),
    )


def replicate_per_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same rows as `left.join(right.select(keys), keys)` by multiplying counts and exploding.

    Both sides are reduced to counts map-side. Row replication is then distributed across all tasks.
    """
    match_counts = right.groupBy(*keys).agg(F.count("*").alias("partners"))
    matched = left.groupBy(*left.columns).count().join(match_counts, list(keys))
    chunks = _split_into_chunks(
        matched, F.col("count") * F.col("partners")
    ).repartition(_get_shuffle_partitions(left), *left.columns, "bundle")
    return chunks.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *left.columns
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split_into_chunks(df: DataFrame, total_copies: Column) -> DataFrame:
    """Split each row's `total_copies` into chunks of at most `_COPIES_PER_CHUNK`.

    Adds the chunk offset as `bundle` and the chunk size as `copies`. Unlike a random salt,
    the offset is deterministic across task retries.
    """
    start = F.col("bundle")
    chunks = df.withColumn("bundle", F.lit(0))
    # Explode in two passes to keep each array small, even for a trillion copies.
    for span, step in (
        (total_copies, _COPIES_PER_CHUNK**2),
        (_COPIES_PER_CHUNK**2, _COPIES_PER_CHUNK),
    ):
        end = F.least(start + span, total_copies) - 1
        chunks = chunks.withColumn(
            "bundle", F.explode(F.sequence(start, end, F.lit(step)))
        )
    return chunks.withColumn(
        "copies", F.least(total_copies - start, F.lit(_COPIES_PER_CHUNK))
    )
