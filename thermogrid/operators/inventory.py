"""Inventory landed data and find the dates that still need a backfill."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermogrid.functions.dates import date_literal, is_in_date_range
from thermogrid.sources import raw_files
from thermogrid.sources.schemas import DATASETS


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return one row per `date` from `start` to `end` inclusive, or no rows if `start` is after `end`."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start), F.col("id").cast("int")).alias("date")
    )


def describe_files(archive: DataFrame) -> DataFrame:
    """Return metadata for each archived file, including its size and `records` count (null if unreadable)."""
    parsed = raw_files.with_records(
        raw_files.with_folder_metadata(archive), fields=["city"]
    )
    return parsed.select(
        "path",
        "dataset",
        "folder_date",
        "modified_at",
        F.octet_length("content").alias("size_bytes"),
        F.array_size("records").alias("records"),
        "entries",
    )


def partition_inventory(files: DataFrame) -> DataFrame:
    """Aggregate file, byte and record counts per dataset and date partition."""
    partition_stats = files.groupBy("dataset", "folder_date").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.count_if(F.col("records").isNull()).alias("unreadable_files"),
        F.count_if(F.col("records") == 0).alias("empty_files"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.max("modified_at").alias("last_modified"),
    )
    return partition_stats.withColumn(
        "dataset_files", F.sum("files").over(Window.partitionBy("dataset"))
    )


def get_folder_presence(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the `dataset` and folder `date` of each record and file. `landed` is false for files with no entries."""
    folder_date = F.col("folder_date").alias("date")
    return records.select(
        "dataset", folder_date, F.lit(True).alias("landed")
    ).unionByName(
        files.select(
            "dataset",
            folder_date,
            F.coalesce(F.col("entries") > 0, F.lit(False)).alias("landed"),
        )
    )


def landing_calendar(
    folder_presence: DataFrame,
    start: dt.date,
    end: dt.date,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Return the `state` of each dataset and date in the range: `landed`, `unusable` or `missing`."""
    expected = date_spine(folder_presence.sparkSession, start, end).withColumn(
        "dataset", F.explode(F.lit(list(datasets)))
    )
    observed = folder_presence.filter(
        is_in_date_range(F.col("date"), start, end) & F.col("dataset").isin(*datasets)
    )
    has_landed = F.bool_or("landed")
    state = (
        F.when(has_landed, "landed").when(~has_landed, "unusable").otherwise("missing")
    )
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("dataset", "date")
        .agg(state.alias("state"))
    )


def pending_dates(calendar: DataFrame) -> DataFrame:
    return calendar.filter(F.col("state") != "landed").withColumnRenamed(
        "state", "reason"
    )


def summarize_backfill_plan(calendar: DataFrame) -> DataFrame:
    """Return the landed and pending date counts and the pending date range for each dataset."""
    pending_date = F.when(F.col("state") != "landed", F.col("date"))
    return calendar.groupBy("dataset").agg(
        F.count("*").alias("total_dates"),
        F.count_if(pending_date.isNull()).alias("landed_dates"),
        F.count(pending_date).alias("pending_dates"),
        F.min(pending_date).alias("first_pending"),
        F.max(pending_date).alias("last_pending"),
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Collect a column's distinct non-null dates, sorted. The size is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
