"""Data lake layout: the locations that jobs read and write under a single root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from thermogrid.sources.raw_zone import RawZone
from thermogrid.sources.schemas import CURATED_SCHEMA, Schema
from thermogrid.sources.stored import DatePartitionedTable, AppendOnlyTable
from thermogrid.sources.workspace import new_workspace_path


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Lake":
        """Return a new, empty lake in the cluster's shared folder."""
        return cls(spark, new_workspace_path(spark, prefix))

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    @property
    def raw(self) -> RawZone:
        return RawZone(self.spark, self.path("raw"))

    @property
    def curated(self) -> DatePartitionedTable:
        """The curated table, with one row per city and day, partitioned by day."""
        return DatePartitionedTable(
            self.spark, self.path("curated", "city_days"), CURATED_SCHEMA
        )

    def log(self, name: str, schema: Schema) -> AppendOnlyTable:
        """Return the operational log table with the given name."""
        return AppendOnlyTable(self.spark, self.path("ops", name), schema)
