"""Working storage that outlives any executor: the shared folder named in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermogrid.session import limit_task_size, tuned
from thermogrid.sources.folders import qualify_path, temporary_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="thermogrid-"))
    return spark_context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/thermogrid/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = rows.sparkSession
    checkpoint_dir = qualify_path(spark, shared_folder(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(checkpoint_dir):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and apply the `tuned` settings within the block. Lost partitions are recomputed."""
    with tuned(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


@contextmanager
def spooled(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a full table as temporary Parquet in the shared folder, using far less space than `cached`."""
    spark = rows.sparkSession
    with limit_task_size(spark), temporary_folder(
        spark, f"{shared_folder(spark).rstrip('/')}/thermogrid"
    ) as temp_dir:
        rows.write.partitionBy(*partition_by).parquet(
            f"{temp_dir}/rows", compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
