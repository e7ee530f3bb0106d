"""List and write `year=/month=/day=` partitions on any file system that Spark supports."""

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Literal
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions.dates import month_start, partition_keys
from thermogrid.session import tuned

Grain = Literal["day", "month"]

PARTITION_COLUMNS: dict[Grain, tuple[str, ...]] = {
    "day": ("year", "month", "day"),
    "month": ("year", "month"),
}

_FOLDER_PATTERN: dict[Grain, re.Pattern] = {
    "day": re.compile(r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})$"),
    "month": re.compile(r"/year=([0-9]{4})/month=([0-9]{2})$"),
}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path`, using the session's configured schemes and credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files at or under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def get_file_size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from `DataFrame.inputFiles`."""
    return get_size_and_file_count(spark, unquote(file_uri))[0]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for Python workers, which cannot use the Hadoop API."""
    scheme, _, path = qualified_path.partition(":")
    return FileSystem.from_uri(
        {"file": path, "s3a": f"s3:{path}"}.get(scheme, qualified_path)
    )


def folder_name(period: dt.date, grain: Grain) -> str:
    month_path = f"year={period.year:04d}/month={period.month:02d}"
    return f"{month_path}/day={period.day:02d}" if grain == "day" else month_path


def build_glob(names: Iterable[str]) -> str:
    """Build a glob matching any of the names. A single name is returned as is, to avoid listing its parent."""
    unique_names = sorted(set(names))
    return (
        unique_names[0]
        if len(unique_names) == 1
        else "{" + ",".join(unique_names) + "}"
    )


def list_periods(
    spark: SparkSession,
    root: str,
    grain: Grain,
    candidates: Iterable[dt.date] | None = None,
    holding: str = "",
) -> list[dt.date]:
    """Return the sorted start dates of the daily or monthly partitions under `root`.

    `candidates` restricts the result to those periods and the listing to their months. If `holding` is
    given, a partition must have a child matching that glob. Partitions with invalid dates are skipped.
    """
    requested = None if candidates is None else set(candidates)
    if requested == set():
        return []
    month_glob = (
        "year=*/month=*"
        if requested is None
        else build_glob(folder_name(period, "month") for period in requested)
    )
    segments = (root, month_glob, "day=*" if grain == "day" else "", holding)
    paths = glob(spark, "/".join(filter(None, segments)))
    existing = {
        parse_period(posixpath.dirname(path) if holding else path, grain)
        for path in paths
    } - {None}
    return sorted(existing if requested is None else existing & requested)


def parse_period(partition_path: str, grain: Grain) -> dt.date | None:
    """Parse the period's start date from the end of a partition path, or return None if it is invalid."""
    match = _FOLDER_PATTERN[grain].search(partition_path)
    return match and _date_or_none(*match.groups())


def _date_or_none(year: str, month: str, day: str = "01") -> dt.date | None:
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


def period_start(date_col: Column, grain: Grain) -> Column:
    """Truncate a date to the start of its partition period."""
    return date_col if grain == "day" else month_start(date_col)


def folder_date() -> Column:
    """Build a date from the partition columns. Filters on it allow partition pruning."""
    return F.concat_ws("-", *PARTITION_COLUMNS["day"]).try_cast("date")


def with_partition_columns(
    rows: DataFrame, date_col: Column, grain: Grain = "day"
) -> DataFrame:
    keys = partition_keys(date_col)
    return rows.withColumns({name: keys[name] for name in PARTITION_COLUMNS[grain]})


def write_partitions(
    rows: DataFrame,
    root: str,
    columns: Sequence[str],
    file_format: str,
    arranged: bool = False,
    **options: str,
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Spark stages the files and commits the partitions only after every task has succeeded.
    Rebalancing produces one file per typical partition and splits oversized ones across tasks.
    Set `arranged` to skip the rebalance when each partition's rows are already clustered in a few tasks.
    """
    with tuned(rows.sparkSession):
        writer = (
            (rows if arranged else rows.hint("rebalance", *columns))
            .write.partitionBy(*columns)
            .mode("overwrite")
        )
        writer.options(partitionOverwriteMode="dynamic", **options).format(
            file_format
        ).save(root)
