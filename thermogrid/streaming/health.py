"""A live summary of run statuses from a stream of source outcomes."""

from pyspark.sql import DataFrame

from thermogrid.operators import runs
from thermogrid.sources.schemas import TABLE_SCHEMAS, Schema
from thermogrid.streaming.job import StreamingJob

_RUN_HEALTH_SCHEMA: Schema = {
    "run_date": "date",
    **dict.fromkeys(
        (
            "deployments",
            "success_runs",
            "partial_runs",
            "failed_runs",
            "attempts",
            "alerts",
        ),
        "bigint",
    ),
}


class RunHealth(StreamingJob):
    """Aggregate run statuses by run date. An attempt is reclassified if its second source's outcome arrives later."""

    name = "run_health"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._state("outcomes", TABLE_SCHEMAS["source_outcomes"], "run_date")
        affected_partitions = state.merge(
            batch_df.distinct(),
            lambda existing_df, incoming_df: existing_df.unionByName(
                incoming_df
            ).distinct(),
        )
        self._table("board", _RUN_HEALTH_SCHEMA, "run_date").replace(
            runs.health_board(runs.attempts(state.read(affected_partitions)))
        )

    def result(self) -> DataFrame:
        return (
            self._table("board", _RUN_HEALTH_SCHEMA, "run_date")
            .read()
            .select(*_RUN_HEALTH_SCHEMA)
        )
