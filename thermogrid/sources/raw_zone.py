"""The lake's raw zone: JSON files partitioned as `{dataset}/year=YYYY/month=MM/day=DD/`.

Two file layouts can coexist and are detected from the content. The landing jobs write JSON Lines
in which every record starts with `"layout":"lines"`. Any other file is treated as an external
delivery: a single, possibly multiline, JSON array. Parsing is all-or-nothing in both layouts,
so a corrupt file yields no records.
"""

import datetime as dt
import gzip
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.session import tuned
from thermogrid.sources import changes, folders, raw_files
from thermogrid.sources.raw_files import RECORD_SCHEMA
from thermogrid.sources.schemas import (
    DATASETS,
    RAW_RECORD_SCHEMAS,
    Schema,
    to_ddl,
    empty_frame,
)

# Files are read whole, so limit landed files to a few megabytes each.
RECORDS_PER_FILE = 20_000

_GZIP_LEVEL = 3
_LINES_MARKER = '{"layout":"lines",'
_DAY_COLUMNS = folders.PARTITION_COLUMNS["day"]
_WHOLE_FILE_SCHEMA: Schema = {
    "content": "string",
    **dict.fromkeys(_DAY_COLUMNS, "string"),
}
_BINARY_FILE_SCHEMA: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_FILE_METADATA_SCHEMA: Schema = {
    "dataset": "string",
    "folder_date": "date",
    "path": "string",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RawScan:
    """A scan of raw files, with one row per typed record and a placeholder row per file without records.

    `path` is relative to the lake root, as in the archive table.
    """

    rows: DataFrame

    @classmethod
    def of_archive(cls, archive_df: DataFrame) -> "RawScan":
        """Scan the files stored in an archive table."""
        return cls.of_files(
            raw_files.with_folder_metadata(archive_df).withColumn(
                "size_bytes", F.octet_length("content")
            )
        )

    @classmethod
    def of_files(cls, files_df: DataFrame, strict: bool = True) -> "RawScan":
        parsed_df = raw_files.with_records(files_df, strict=strict).withColumn(
            "readable", F.col("records").isNotNull()
        )
        exploded_df = parsed_df.withColumn("record", F.explode_outer("records"))
        record = F.col("record")
        is_record = record.isNotNull().alias("is_record")
        return cls(
            exploded_df.select(
                *_FILE_METADATA_SCHEMA,
                "readable",
                is_record,
                *raw_files.parse_fields(record),
            )
        )

    def lean(self, excluded_fields: Iterable[str] = ()) -> "RawScan":
        """Prune the scan for caching to what `records` and `unreadable_files` need, nulling out `excluded_fields`."""
        null_columns = {
            name: F.lit(None).cast(RECORD_SCHEMA[name]) for name in excluded_fields
        }
        unreadable_path = F.when(~F.col("readable"), F.col("path"))
        return RawScan(
            self.rows.withColumns({"path": unreadable_path, **null_columns}).drop(
                "modified_at", "size_bytes"
            )
        )

    def records(self, dataset: str | None = None) -> DataFrame:
        """Return typed records with their `dataset` and `folder_date`. `date` remains an unparsed string."""
        records_df = self.rows.filter("is_record")
        if dataset is None:
            return records_df.select("dataset", "folder_date", *RECORD_SCHEMA)
        return records_df.filter(F.col("dataset") == dataset).select(
            "dataset", "folder_date", *RAW_RECORD_SCHEMAS[dataset]
        )

    def files(self) -> DataFrame:
        """Return one row per file with its record count in `records`, which is null for unreadable files."""
        record_count = F.when(F.bool_and("readable"), F.count_if("is_record"))
        return self.rows.groupBy(*_FILE_METADATA_SCHEMA).agg(
            record_count.alias("records")
        )

    def unreadable_files(self) -> DataFrame:
        return self.rows.filter(~F.col("readable")).select(
            "dataset", "folder_date", "path"
        )


@dataclass(frozen=True)
class RawZone:
    spark: SparkSession
    path: str

    def root(self, dataset: str) -> str:
        return f"{self.path}/{dataset}"

    def folder(self, dataset: str, day: dt.date) -> str:
        return f"{self.root(dataset)}/{folders.folder_name(day, 'day')}"

    def days(
        self, dataset: str, candidates: Iterable[dt.date] | None = None
    ) -> list[dt.date]:
        """List the dataset's partition dates, optionally restricted to `candidates`."""
        return folders.list_periods(self.spark, self.root(dataset), "day", candidates)

    def land(
        self, dataset: str, records_df: DataFrame, ingested_at: dt.datetime
    ) -> None:
        """Write the records with an ingestion timestamp, overwriting the partitions for their `date` values."""
        timestamped_df = records_df.withColumns(
            {"layout": F.lit("lines"), "ingested_at": F.lit(ingested_at)}
        )
        output_df = folders.with_partition_columns(
            timestamped_df.select("layout", *RAW_RECORD_SCHEMAS[dataset]), F.col("date")
        )
        options = {**_JSON_OPTIONS, "maxRecordsPerFile": str(RECORDS_PER_FILE)}
        folders.write_partitions(
            output_df, self.root(dataset), _DAY_COLUMNS, "json", **options
        )

    def land_nothing(self, dataset: str, day: dt.date) -> None:
        """Write an empty JSON array to tell readers that the day was fetched but had no records."""
        folders.write_text(self.spark, f"{self.folder(dataset, day)}/empty.json", "[]")

    def restore(self, archive_df: DataFrame, compressed: bool = False) -> None:
        """Restore files from an archive table under their original names, overwriting existing files.

        Spark's writers cannot set file names, so the tasks write through Arrow. Characters that
        would hide a file from Spark, or that Hadoop rejects in a name, are percent-encoded.
        If `compressed`, files are gzipped and given a `.gz` extension so Spark decompresses them on read.
        """
        zone_uri = folders.qualify_path(self.spark, self.path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = folders.resolve_arrow_path(zone_uri)
            for dataset, day, name, content in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                folder = f"{root}/{dataset}/{folders.folder_name(day.as_py(), 'day')}"
                encoded_name = re.sub(
                    r"^[._]",
                    lambda match: f"%{ord(match[0]):X}",
                    quote(name.as_py(), " "),
                )
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(
                        gzip.compress(content.as_buffer(), _GZIP_LEVEL)
                        if compressed
                        else content.as_buffer()
                    )
                file_system.move(
                    temp_path, f"{folder}/{encoded_name}{'.gz' if compressed else ''}"
                )
            yield from ()

        file_name = F.substring_index("path", "/", -1).alias("name")
        files_df = raw_files.with_folder_metadata(archive_df).select(
            "dataset", "folder_date", file_name, "content"
        )
        files_df.mapInArrow(write_files, "nothing int").write.format("noop").mode(
            "append"
        ).save()

    def scan(
        self,
        days: Sequence[dt.date] | None = None,
        datasets: Sequence[str] = DATASETS,
        delivered_only: bool = False,
        strict: bool = True,
    ) -> RawScan:
        """Read the partitions for the given days, or all by default. Missing partitions are skipped.

        If `strict`, an array with non-object elements is unreadable; otherwise those elements are dropped.
        """
        files_df = empty_frame(
            self.spark, {**_FILE_METADATA_SCHEMA, "content": "string"}
        )
        for dataset in datasets:
            if paths := [self.folder(dataset, day) for day in self.days(dataset, days)]:
                reader = self.spark.read.schema(to_ddl(_WHOLE_FILE_SCHEMA)).option(
                    "basePath", self.root(dataset)
                )
                with tuned(self.spark):
                    files_df = files_df.union(
                        reader.text(paths, wholetext=True).select(
                            *_file_metadata_columns(dataset), "content"
                        )
                    )
        content = F.col("content")
        is_json_lines = content.startswith(_LINES_MARKER)
        if delivered_only:
            return RawScan.of_files(files_df.filter(~is_json_lines), strict)
        json_array = F.concat(
            F.lit("["),
            F.replace(F.rtrim(content, F.lit("\n")), F.lit("\n"), F.lit(",")),
            F.lit("]"),
        )
        return RawScan.of_files(
            files_df.withColumn(
                "content", F.when(is_json_lines, json_array).otherwise(content)
            ),
            strict,
        )

    def changed_days(self) -> DataFrame:
        """Stream the `folder_date` of every partition in which a file was added, rewritten or removed."""
        return changes.stream_changed_folders(self.spark, self.path)

    def new_files(self, dataset: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `folder_date` of every file that lands under a new name, without reading its content."""
        reader = self.spark.readStream.format("binaryFile").schema(
            to_ddl(_BINARY_FILE_SCHEMA)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default the file source skips files over a week older than the latest it has seen, and
        # fails on files that a new landing has just overwritten, even though their replacements also arrive.
        reader = reader.options(maxFileAge="36500d", ignoreMissingFiles="true")
        files_df = reader.load(f"{self.root(dataset)}/year=*/month=*/day=*")
        date_string = F.regexp_replace(
            "path",
            r"^.*/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/[^/]+$",
            "$1-$2-$3",
        )
        return files_df.select(
            date_string.try_cast("date").alias("folder_date")
        ).dropna()


def _file_metadata_columns(dataset: str) -> list[Column]:
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return [
        F.lit(dataset).alias("dataset"),
        folders.folder_date().alias("folder_date"),
        F.format_string(
            f"raw/{dataset}/year=%s/month=%s/day=%s/%s", *_DAY_COLUMNS, file_name
        ).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]
