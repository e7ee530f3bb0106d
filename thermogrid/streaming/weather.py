"""Maintain the current weather table from a stream of responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.operators import weather_responses
from thermogrid.operators.latest import make_upsert_merger
from thermogrid.sources.schemas import TABLE_SCHEMAS, WEATHER_MEASURES, Schema
from thermogrid.sources.stored import BatchPartitionedTable
from thermogrid.sources.workspace import cached
from thermogrid.streaming.job import StreamingJob

_WEATHER_RECORD_SCHEMA: Schema = {
    "city": "string",
    "date": "date",
    "fetch_id": "bigint",
    **WEATHER_MEASURES,
}


class CurrentWeather(StreamingJob):
    """Upserts one row per city and date, keeping the latest by fetch_id regardless of arrival order."""

    name = "weather"

    @property
    def unusable(self) -> BatchPartitionedTable:
        """Dead-letter table with the full payloads of error responses and malformed responses."""
        return self._batch_log("unusable", TABLE_SCHEMAS["weather_payloads"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(weather_responses.parse_responses(batch_df)) as responses_df:
            self.unusable.record(responses_df.filter(~F.col("usable")), batch_id)
            entries_df = weather_responses.get_latest_entries(
                weather_responses.explode_daily_entries(responses_df)
            )
            self._state("current", _WEATHER_RECORD_SCHEMA).merge(
                entries_df, make_upsert_merger(["date", "city"], "fetch_id")
            )

    def result(self) -> DataFrame:
        return self._state("current", _WEATHER_RECORD_SCHEMA).read()
