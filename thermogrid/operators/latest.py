"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, *tiebreakers: Column | str
) -> DataFrame:
    """Return the row with the highest `version_col` for each key, taking the first by `tiebreakers` on a tie.

    This is safe for skewed keys. Spark plans `row_number() = 1` as a window group limit that also
    runs before the shuffle, so each map task emits one row per key regardless of its input size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(version_col), *tiebreakers)
    )
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def make_upsert_merger(
    keys: Sequence[str], version_col: str
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that upserts incoming rows into existing rows, keeping the highest version per key."""
    return lambda existing, incoming: latest_per_key(
        existing.unionByName(incoming), keys, version_col
    )


def make_new_version_filter(
    keys: Sequence[str], version_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps each key's latest row, unless an equal or higher version is marked `is_stored`."""
    return lambda df: latest_per_key(df, keys, version_col, F.desc("is_stored")).filter(
        ~F.col("is_stored")
    )
