"""Write pages to deterministic, sharded WARC files and read them back."""

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermogrid.llm import batches
from thermogrid.llm.spreading import range_partition_id, salted_join, stored
from thermogrid.llm.warc_format import Page, build_compressed_record, read_records
from thermogrid.sources.folders import resolve_arrow_path, qualify_path

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings.

    A shard is a page id range with about `shard_bytes` of records, or more if needed to stay within
    `max_shards`. The writer rolls over to a new file once the compressed size reaches `file_bytes`.
    """

    shard_bytes: int = 16 << 20
    max_shards: int = 1 << 15
    file_bytes: int = 1 << 30


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime = dt.datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row, ordered by id, and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. All records use the UTC timestamp `captured_at`.

    Output is independent of input order and partitioning. Each file is written under a temporary
    name and renamed when complete, and the manifest is committed last in the same way. Readers only
    open files in the manifest, so orphaned files from failed tasks are harmless and a failed run can
    be retried. Raises `FileExistsError` if the folder already has a manifest.

    Null HTML becomes an empty payload, a null URL becomes `urn:page:<id>`, and null ids sort first.
    Rows with duplicate ids each get a record. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    fs, root = resolve_arrow_path(folder)
    if fs.get_file_info(f"{root}/{MANIFEST}").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds archives.")
    fs.create_dir(root)

    text = F.coalesce("html", F.lit(""))
    payload_hash = F.unhex(F.sha2(text, 256))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload_hash.alias("key"),
        text.alias("text"),
    )
    page_index = stored(
        pages.select("page_id", "url", "key", F.octet_length("text").alias("size")),
        "page-index",
    )
    boundaries = _compute_shard_boundaries(page_index, layout)
    # Revisit marker rows have null text and sort just before their page, so payloads are shuffled only once.
    sorted_pages = (
        pages.unionByName(
            _find_revisits(page_index.where(F.col("size") >= min_revisit_bytes)),
            allowMissingColumns=True,
        )
        .withColumn("shard", range_partition_id(F.col("page_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "key", "url", "text")
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batch_iter
            for i in range(0, len(batch), 256)
            for row in batch[i : i + 256].to_pylist()
        )
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            records = _records(shard_rows, date)
            for part, first_record in enumerate(records):
                entry = _write_file(
                    folder,
                    f"{shard:05d}-{part:05d}",
                    chain([first_record], records),
                    layout.file_bytes,
                )
                yield pa.RecordBatch.from_pylist(
                    [{**entry, "shard": shard}], _MANIFEST_SCHEMA
                )

    temp_name = f"{MANIFEST}.{uuid.uuid4().hex}.tmp"
    sorted_pages.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/{temp_name}")
    fs.move(f"{root}/{temp_name}", f"{root}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the files in the folder's manifest into one row per record, using one task per file.

    Revisits have a null `payload`, but `payload_bytes` and `payload_digest` still describe the full
    payload. All digests and per-file record counts are verified, and a mismatch fails the read.
    """
    folder = qualify_path(spark, folder)
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            rec
            for batch in batch_iter
            for entry in batch.to_pylist()
            for rec in _read_file(folder, entry)
        ):
            buffer.append(record)
            buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= batches.SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder).select("file", "records")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _compute_shard_boundaries(
    page_index: DataFrame, layout: ArchiveLayout
) -> list[int]:
    """Return the page ids that split the records into shards of roughly equal size.

    Spark's built-in range partitioning samples differently on each run. This samples deterministically
    by hashing the page id, with probability proportional to page size.
    """
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(weight)).first()[0] or 0
    bytes_per_sample = (
        max(layout.shard_bytes, total_bytes // layout.max_shards) // _SAMPLES_PER_SHARD
        + 1
    )
    sampled_ids = (
        page_index.where(
            F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < weight
        )
        .select("page_id")
        .dropna()
    )
    return sorted(set(sampled_ids.toArrow()["page_id"].to_pylist()))[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


def _find_revisits(page_index: DataFrame) -> DataFrame:
    """Return the `page_id` and `key` of every revisit, with the `original` page that stores its payload."""
    groups = page_index.groupBy("key").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_rows"),
    )
    duplicate_groups = stored(groups.where("n_rows > 1"), "repeated-payloads")
    members = salted_join(
        page_index.select("page_id", "key"),
        duplicate_groups,
        "key",
        duplicate_groups,
        spread_by="page_id",
    )
    return members.where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    ).select("page_id", "key", "original")


def _records(rows: Iterable[dict], date: str) -> Iterator[tuple[int | None, bytes]]:
    for _, page_rows in groupby(rows, lambda row: (row["page_id"], row["key"])):
        original = None
        for row in page_rows:
            if row["text"] is None:
                original = Page(**row["original"])
            else:
                page = Page(row["page_id"], row["url"])
                yield page.page_id, build_compressed_record(
                    page, row["text"].encode(), date, original
                )


def _write_file(
    folder: str, stem: str, records: Iterator[tuple[int | None, bytes]], limit: int
) -> dict:
    """Write records until the file reaches `limit` bytes, and return its manifest entry.

    The file name includes its checksum, so a rename can only overwrite identical content.
    """
    fs, root = resolve_arrow_path(folder)
    temp_path = f"{root}/{stem}.{uuid.uuid4().hex}.tmp"
    checksum = hashlib.sha256()
    entry = {"records": 0, "bytes": 0}
    with fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20) as out:
        for page_id, record in records:
            out.write(record)
            checksum.update(record)
            entry.setdefault("first_page_id", page_id)
            entry.update(
                last_page_id=page_id,
                records=entry["records"] + 1,
                bytes=entry["bytes"] + len(record),
            )
            if entry["bytes"] >= limit:
                break
    file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{root}/{file_name}").type == FileType.NotFound:
        fs.move(temp_path, f"{root}/{file_name}")
    else:
        fs.delete_file(temp_path)
    return {**entry, "file": file_name, "sha256": checksum.hexdigest()}


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = resolve_arrow_path(folder)
    n_records = 0
    with fs.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for n_records, record in enumerate(read_records(stream), 1):
            yield {**record, "file": entry["file"]}
    if n_records != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} records, but the manifest lists {entry['records']}."
        )
