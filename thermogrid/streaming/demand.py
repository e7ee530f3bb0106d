"""Daily demand statistics from a stream of hourly readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.limits import DEFAULT_LIMITS
from thermogrid.operators import readings
from thermogrid.sources.schemas import DEMAND_MEASURES, Schema
from thermogrid.streaming.job import StreamingJob

_READING_SCHEMA: Schema = {
    "region_id": "string",
    "date": "date",
    "hour": "int",
    "reading_id": "bigint",
    "demand_mwh": "double",
}
_DAILY_DEMAND_SCHEMA: Schema = {
    "region_id": "string",
    "date": "date",
    **DEMAND_MEASURES,
    "is_complete": "boolean",
}


class DailyDemand(StreamingJob):
    """Aggregate demand by region and day. A correction replaces its hour's reading in the mean, max, min and count."""

    name = "daily_demand"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_readings(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return readings.latest_per_hour(existing_df.unionByName(incoming_df))

        state = self._state("hours", _READING_SCHEMA)
        daily_df = readings.daily_rollup(
            state.read(state.merge(readings.hourly_demand(batch_df), upsert_readings))
        )
        is_complete = F.col("hours_collected") == DEFAULT_LIMITS.full_day_hours
        self._table("days", _DAILY_DEMAND_SCHEMA).replace(
            daily_df.withColumn("is_complete", is_complete)
        )

    def result(self) -> DataFrame:
        return (
            self._table("days", _DAILY_DEMAND_SCHEMA)
            .read()
            .select(*_DAILY_DEMAND_SCHEMA)
        )
