"""Track each city's current heat wave or cold snap from the weather stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.operators import city_days, spells
from thermogrid.operators.latest import latest_per_key, make_new_version_filter
from thermogrid.sources.merged import MergedTable
from thermogrid.sources.schemas import Schema
from thermogrid.sources.stored import BatchPartitionedTable
from thermogrid.sources.workspace import cached
from thermogrid.streaming.job import StreamingJob

# Do not change for an existing lake: this determines which partition stores a city's streak segments.
NUM_CITY_BUCKETS = 16

_DAILY_TEMP_SCHEMA: Schema = {
    "city": "string",
    "date": "date",
    "record_id": "bigint",
    "temp_mean_f": "double",
}
_STREAK_SEGMENT_SCHEMA: Schema = {
    "city": "string",
    "kind": "string",
    "end_date": "date",
    "days": "int",
}
_STATE_SCHEMA: Schema = {
    "city": "string",
    "last_date": "date",
    "current_kind": "string",
    "current_days": "int",
    "longest_hot_days": "int",
    "longest_cold_days": "int",
}


class CityStreaks(StreamingJob):
    """Publishes the streak state of every city present in each micro-batch.

    Daily records are compacted into streak segments, partitioned by city bucket and year. A late or
    corrected record triggers recomputation of the surrounding segments. A city's state is derived from
    the segments in its bucket without rescanning its other daily records.
    """

    name = "city_streaks"

    @property
    def updates(self) -> BatchPartitionedTable:
        """Log of all published states, each with the ID of the batch that produced it."""
        return self._batch_log("updates", _STATE_SCHEMA)

    @property
    def pieces(self) -> MergedTable:
        partitions = {"bucket": _compute_city_bucket(), "year": F.year("end_date")}
        return MergedTable(
            self.lake.spark, self._path("pieces"), _STREAK_SEGMENT_SCHEMA, partitions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_table = self._state("days", {**_DAILY_TEMP_SCHEMA, "batch_id": "bigint"})
        segments_table = self.pieces
        incoming_df = city_days.filter_valid_keys(
            batch_df.select(*_DAILY_TEMP_SCHEMA)
        ).withColumn("batch_id", F.lit(batch_id))
        stored_df = daily_table.read(
            daily_table.extend(
                incoming_df, make_new_version_filter(city_days.KEY, "record_id")
            ).folders
        )
        segments_table.merge(
            spells.to_daily_segments(stored_df.filter(F.col("batch_id") == batch_id)),
            spells.revised_pieces,
        )
        with cached(incoming_df.select("city").distinct()) as cities_df:
            buckets = [
                f"bucket={bucket}"
                for (bucket,) in cities_df.select(_compute_city_bucket())
                .distinct()
                .collect()
            ]
            states_df = spells.compute_streak_states(
                segments_table.read(buckets).join(cities_df, "city", "left_semi")
            )
            self.updates.record(states_df, batch_id)

    def result(self) -> DataFrame:
        latest_df = latest_per_key(self.updates.read(), ["city"], "batch_id")
        return latest_df.filter(F.col("last_date").isNotNull()).select(*_STATE_SCHEMA)


def _compute_city_bucket() -> Column:
    return F.pmod(F.xxhash64("city"), F.lit(NUM_CITY_BUCKETS))
