"""Exact percentiles of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_percentile(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    bucket_width: float,
) -> DataFrame:
    """Return each group's `percentile`: the smallest value with at least `percent` percent of rows at or below it.

    Each row is weighted by its `count` column. A histogram locates the bucket containing
    the target rank, so only the distinct values in that bucket need to be sorted.
    """
    # A non-nullable bucket stops the join from pushing down a null filter, so all uses of `value_counts` share one shuffle.
    bucketed = value_counts.withColumn(
        "bucket", F.coalesce(F.floor(F.col(value_col) / bucket_width), F.lit(0))
    )

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "bucket").agg(F.sum("count").alias("size"))
    target_rank = F.ceil(
        F.sum("size").over(group_window).cast("decimal(20,0)") * percent / 100
    ).cast("long")
    preceding_count = F.sum("size").over(group_window.orderBy("bucket")) - F.col("size")
    target_buckets = histogram.withColumn("rank", target_rank - preceding_count).filter(
        F.col("rank").between(1, F.col("size"))
    )

    bucket_values = (
        bucketed.join(target_buckets, [*keys, "bucket"])
        .groupBy(*keys, "rank", value_col)
        .agg(F.sum("count").alias("count"))
    )
    ranked = bucket_values.withColumn(
        "seen", F.sum("count").over(group_window.orderBy(value_col))
    )
    return (
        ranked.filter(F.col("seen") >= F.col("rank"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("percentile"))
    )
