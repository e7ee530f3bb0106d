"""Helpers for creating a Spark session and tuning an existing one."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# A row takes about ten times as much memory in a sort or an aggregation as it does in Parquet.
TASK_BYTES = 16 << 20

_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_SHUFFLE_PARTITIONS = 512


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it.

    Results do not depend on these settings, so any session can be used.
    """
    builder = SparkSession.builder.appName("thermogrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(
    spark: SparkSession, further: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily tune the session for heavily partitioned data, restoring its configuration on exit."""
    settings = {
        # Writes rely on adaptive execution to split oversized partitions.
        "spark.sql.adaptive.enabled": "true",
        # Writes have a fixed overhead per partition directory regardless of data size, so keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Daily partitions contain many small files; let one task read hundreds of them instead of 32.
        "spark.sql.files.openCostInBytes": "256KB",
        # Use one file listing task per core instead of one per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        **(further or {}),
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Like `tuned`, but also limit partition size for jobs that sort or buffer every row.

    Larger inputs produce more tasks rather than larger ones. Existing lower size limits are preserved.
    """
    overrides = {
        key: str(TASK_BYTES)
        for key in _TASK_SIZE_KEYS
        if _parse_bytes(spark.conf.get(key)) > TASK_BYTES
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if int(num_partitions) < _MIN_SHUFFLE_PARTITIONS:
        overrides[_INITIAL_PARTITIONS_KEY] = str(_MIN_SHUFFLE_PARTITIONS)
    return tuned(spark, overrides)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(
        r"([0-9]+)([kmgtp]?)i?b?", size.strip().lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure in submission order, if any.
    """
    with tuned(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
