"""Replay historical data in batches to bootstrap or rebuild an incremental job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.sources import folders
from thermogrid.sources.schemas import TABLE_SCHEMAS, to_ddl
from thermogrid.sources.tables import read_table, table_path
from thermogrid.sources.workspace import new_workspace_path

# Even small inputs are split into this many batches; large ones use as many as the size limits require.
TARGET_BATCH_COUNT = 3
MAX_BATCH_BYTES = 8 << 30
MAX_ROWS_PER_CHUNK = 50_000_000


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a whole table in micro-batches of at most `max_batch_bytes`, or one file if that is larger.

    Spark cannot split a file across micro-batches, so a table whose average file size exceeds the
    batch size is first rewritten as smaller files in the shared workspace. Files are only counted
    here; the streaming source does the listing.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    size_bytes, file_count = folders.get_size_and_file_count(spark, path)
    batch_count = max(TARGET_BATCH_COUNT, math.ceil(size_bytes / max_batch_bytes))
    if file_count > batch_count:
        return reader.option(
            "maxBytesPerTrigger", math.ceil(size_bytes / batch_count)
        ).parquet(path)
    table_df = read_table(spark, tables_dir, name)
    path = new_workspace_path(spark, f"{name}_feed")
    table_df.write.option(
        "maxRecordsPerFile", math.ceil(table_df.count() / batch_count)
    ).parquet(path)
    size_bytes, _ = folders.get_size_and_file_count(spark, path)
    # Leave headroom so each write task's small final file can share a batch with other files.
    return reader.option(
        "maxBytesPerTrigger",
        min(max_batch_bytes, math.ceil(1.25 * size_bytes / batch_count)),
    ).parquet(path)


def split_by_timestamp(
    df: DataFrame, timestamp_col: str, max_chunk_rows: int = MAX_ROWS_PER_CHUNK
) -> list[DataFrame]:
    """Split by a non-null timestamp column into chunks of up to roughly `max_chunk_rows` rows, oldest first."""
    epoch_micros = F.unix_micros(timestamp_col)
    if not (row_count := df.count()):
        return []
    chunk_count = max(TARGET_BATCH_COUNT, math.ceil(row_count / max_chunk_rows))
    quantiles = [i / chunk_count for i in range(1, chunk_count)]
    [boundaries] = df.agg(
        F.percentile_approx(epoch_micros, quantiles, 100 * chunk_count)
    ).first()
    boundary_filters = [
        F.col(timestamp_col) > F.timestamp_micros(F.lit(boundary))
        for boundary in sorted(set(boundaries))
    ]
    lower_bound_filters = [F.lit(True), *boundary_filters, F.lit(False)]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in zip(lower_bound_filters, lower_bound_filters[1:])
    ]
