"""Helpers for measuring Spark jobs using stage metrics from the session's status store."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.building import build_matched_history


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with rows `read`, `shuffled` and `written`, and the maximum `tasks` per stage."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage() + 1
    yield metrics
    for stage in map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    ):
        if stage:
            stage_data = jvm_context.statusStore().lastStageAttempt(stage.stageId)
            metrics.update(
                shuffled=stage_data.shuffleWriteRecords(),
                written=stage_data.outputRecords(),
            )
            metrics["read"] += stage_data.inputRecords()
            metrics["tasks"] = max(metrics["tasks"], stage_data.numCompleteTasks())


def build_multi_city_history(
    spark: SparkSession, n_cities: int, *dates: str
) -> tuple[DataFrame, DataFrame]:
    """Build raw weather and energy tables, each with one valid record per city and date."""
    return build_matched_history(
        spark,
        *[
            (f"c{index}", date, 50.0, 1.0)
            for date in dates
            for index in range(n_cities)
        ],
    )
