"""Parquet tables that jobs overwrite or append to. Each assumes a single writer at a time."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermogrid.session import tuned
from thermogrid.sources import folders
from thermogrid.sources.folders import PARTITION_COLUMNS, Grain
from thermogrid.sources.schemas import Schema, conform_to_schema, to_ddl, empty_frame


@dataclass(frozen=True)
class _DatePartitionedStore:
    spark: SparkSession
    path: str
    schema: Schema
    grain: Grain = "day"
    date_column: str = "date"

    @property
    def stored_schema(self) -> Schema:
        """The read schema. Partition columns are declared as strings to preserve zero padding."""
        return {**self.schema, **dict.fromkeys(self.partition_columns, "string")}

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return PARTITION_COLUMNS[self.grain]

    def folder(self, period: dt.date) -> str:
        return f"{self.path}/{folders.folder_name(period, self.grain)}"

    def periods(self, candidates: Iterable[dt.date] | None = None) -> list[dt.date]:
        """List the start dates of existing partitions, optionally restricted to `candidates`."""
        return folders.list_periods(self.spark, self.path, self.grain, candidates)

    def read(self, periods: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing or opening other partitions."""
        if periods is None:
            paths = folders.glob(self.spark, self.path)
        else:
            paths = [self.folder(period) for period in self.periods(periods)]
        if not paths:
            return empty_frame(self.spark, self.stored_schema)
        with tuned(self.spark):
            return (
                self.spark.read.schema(to_ddl(self.stored_schema))
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _replace(self, rows: DataFrame, arranged: bool, compression: str) -> None:
        partitioned_df = folders.with_partition_columns(
            rows, F.col(self.date_column), self.grain
        )
        conformed_df = conform_to_schema(partitioned_df, self.stored_schema)
        folders.write_partitions(
            conformed_df,
            self.path,
            self.partition_columns,
            "parquet",
            arranged,
            compression=compression,
        )


class DatePartitionedTable(_DatePartitionedStore):
    """A table partitioned by day or month and updated by overwriting whole partitions."""

    def replace(self, rows: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions in `rows`. Set `arranged` to skip rebalancing rows already clustered by day."""
        self._replace(rows, arranged, "snappy")

    def withdraw(self, periods: Iterable[dt.date]) -> None:
        """Truncate any existing partitions for `periods` by overwriting each with a zero-row file."""
        for period in self.periods(periods):
            empty_frame(self.spark, self.schema).write.mode("overwrite").parquet(
                self.folder(period)
            )


class StagingTable(_DatePartitionedStore):
    """A table of all ingested rows, partitioned by event period and ingestion batch.

    A job stages a batch here and then rebuilds the affected periods in a `DatePartitionedTable`.
    Staging a batch again overwrites it, and a published partition is never the only copy of its data,
    so a job can recover from a failure at any point by rerunning its last batch.
    """

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (*PARTITION_COLUMNS[self.grain], "batch")

    def record(
        self, rows: DataFrame, batch: Column | str | int, arranged: bool = False
    ) -> None:
        self._replace(rows.withColumn("batch", F.lit(batch)), arranged, "zstd")

    def touched_by(self, *batches: str | int) -> list[dt.date]:
        """List the periods that contain rows from any of the given batches."""
        batch_glob = folders.build_glob(f"batch={batch}" for batch in batches)
        return folders.list_periods(
            self.spark, self.path, self.grain, holding=batch_glob
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table for outcomes, reports, metrics or alerts."""

    spark: SparkSession
    path: str
    schema: Schema

    def append(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.mode("append").parquet(self.path)

    def append_entries(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a job's per-day or per-run entries as a single file so the write is atomic."""
        if entries:
            self.append(
                create_local_dataframe(self.spark, entries, self.schema).coalesce(1)
            )

    def read(self) -> DataFrame:
        if not folders.glob(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table with one partition per micro-batch. Writing a batch again overwrites its partition."""

    spark: SparkSession
    path: str
    schema: Schema

    def record(self, rows: DataFrame, batch_id: int, arranged: bool = False) -> None:
        batch_df = conform_to_schema(rows, self.schema).withColumn(
            "batch_id", F.lit(batch_id)
        )
        folders.write_partitions(batch_df, self.path, ["batch_id"], "parquet", arranged)

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        return AppendOnlyTable(
            self.spark, self.path, {**self.schema, "batch_id": "bigint"}
        ).read()


def create_local_dataframe(
    spark: SparkSession, entries: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from driver-side entries, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(entries), to_arrow_schema(spark_schema)), spark_schema
    )


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite `path` with the rows as Parquet and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
