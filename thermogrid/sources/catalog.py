"""Helpers for registering and reading tables in the Spark session catalog."""

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from thermogrid.functions.dates import is_in_date_range
from thermogrid.sources import folders
from thermogrid.sources.schemas import to_ddl
from thermogrid.sources.stored import DatePartitionedTable

_TABLE_NAME = re.compile(r"\w+(\.\w+)*", re.ASCII)
_PATH_PROPERTY = "thermogrid.path"


def publish(table: DatePartitionedTable, name: str | None = None) -> str:
    """Register or refresh an external SQL table over the table's partitions and return its name.

    Call it again after a write to make new partitions visible. The default name is derived from the
    table's path. If the name already refers to a different table, raise ValueError rather than replace it.
    """
    spark = table.spark
    path = folders.qualify_path(spark, table.path)
    name = name or f"thermogrid_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name.")
    if database := name.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.stored_schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.partition_columns)}) LOCATION {location} "
        f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {location})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('{_PATH_PROPERTY}')").first()["value"]
        != path
    ):
        raise ValueError(
            f"The table {name} exists and is not the one stored at {path}."
        )
    if folders.glob(spark, path):
        spark.catalog.recoverPartitions(name)
    return name


def read_days(
    spark: SparkSession, name: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Read a date range from a day-partitioned SQL table using partition pruning."""
    return spark.table(name).filter(is_in_date_range(folders.folder_date(), start, end))
