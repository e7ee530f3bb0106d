"""The run log, which stores the latest attempt for each deployment and run date."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.dates import partition_keys
from thermogrid.operators import runs
from thermogrid.operators.latest import make_upsert_merger
from thermogrid.sources.folders import folder_name
from thermogrid.sources.lake import Lake
from thermogrid.sources.merged import MergedTable
from thermogrid.sources.schemas import RUN_RECORD_SCHEMA


@dataclass(frozen=True)
class RunLog:
    lake: Lake

    @property
    def _table(self) -> MergedTable:
        partition_columns = partition_keys(F.col("run_date"))
        return MergedTable(
            self.lake.spark,
            self.lake.path("ops", "run_log"),
            RUN_RECORD_SCHEMA,
            partition_columns,
        )

    def upsert(self, attempts: DataFrame) -> None:
        """Insert new run dates and replace older records, reading and rewriting only the affected partitions.

        Upserts are idempotent and can be applied in any order.
        """
        self._table.merge(attempts, make_upsert_merger(runs.RUN_KEY, "run_ts"))

    def read(self) -> DataFrame:
        return self._table.read()

    def lookup(self, *run_dates: dt.date) -> DataFrame:
        """Return the records for the given run dates, reading only their partitions."""
        return self._table.read(folder_name(day, "day") for day in run_dates)

    def failed(self) -> DataFrame:
        return self.read().filter(F.col("status") == runs.FAILED)
