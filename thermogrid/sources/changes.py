"""A streaming source that emits the dates of changed raw partitions.

Spark's file source tracks files by path, so it misses files that are overwritten in place.
This source's offset holds a fingerprint per folder, computed from file names, sizes and modification times.
Spark stores offsets in the checkpoint; their size grows with the number of dates, not the number of files.
"""

import datetime as dt
import hashlib
from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from thermogrid.sources import folders
from thermogrid.sources.schemas import DATASETS


def stream_changed_folders(spark: SparkSession, zone_path: str) -> DataFrame:
    spark.dataSource.register(_ChangedFolders)
    return (
        spark.readStream.format(_ChangedFolders.name())
        .option("zone", folders.qualify_path(spark, zone_path))
        .load()
    )


class _ChangedFolders(DataSource):
    @classmethod
    def name(cls) -> str:
        return "thermogrid_changed_folders"

    def schema(self) -> str:
        return "folder_date date"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Reader(self.options["zone"])


class _Reader(DataSourceStreamReader):
    def __init__(self, zone_path: str):
        self.zone = zone_path

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        fs, root = folders.resolve_arrow_path(self.zone)
        fingerprints = {}
        for dataset in DATASETS:
            paths = [f"{root}/{dataset}"]
            for column in folders.PARTITION_COLUMNS["day"]:
                paths = [
                    child
                    for path in paths
                    for child in _list_subfolders(fs, path, f"{column}=")
                ]
            for path in paths:
                if day := folders.parse_period(path, "day"):
                    fingerprints[f"{day} {dataset}"] = _fingerprint_folder(fs, path)
        return dict(sorted(fingerprints.items()))

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        return [
            InputPartition(
                sorted(
                    {
                        folder_key.split()[0]
                        for folder_key, _ in start.items() ^ end.items()
                    }
                )
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[dt.date]]:
        return ((dt.date.fromisoformat(day),) for day in partition.value)


def _list_subfolders(fs: FileSystem, path: str, prefix: str) -> list[str]:
    children = fs.get_file_info(FileSelector(path, allow_not_found=True))
    return [
        child.path
        for child in children
        if child.type == FileType.Directory and child.base_name.startswith(prefix)
    ]


def _fingerprint_folder(fs: FileSystem, folder: str) -> str:
    children = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    file_stats = sorted(
        (f.base_name, f.size, f.mtime_ns)
        for f in children
        if not f.base_name.startswith((".", "_"))
    )
    return hashlib.blake2b(repr(file_stats).encode(), digest_size=8).hexdigest()
