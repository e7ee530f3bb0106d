import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark import TaskContext

from tests.llm.samples import EDGE_CASE_TEXTS, sample_texts
from thermogrid.llm import queries, warc
from thermogrid.llm.corpus import PAGES_SCHEMA
from thermogrid.llm.warc import ArchiveLayout, read_archives, write_archives

SMALL_LAYOUT = ArchiveLayout(shard_bytes=100_000, file_bytes=15_000)
# Synthetic pages: edge cases, text resembling a WARC record, and one payload shared by a third of all pages.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "é" * 400_000,
    *sample_texts()[:100],
    *["<p>Not found</p>"] * 60,
]
URLS = ["http://example.org/", None, "http://example.org/ü \r\nX: y"]
ROWS = [(7 * n - 50, URLS[n % 3], html) for n, html in enumerate(HTML)]


def read_archive_bytes(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("with space") / "archives"
    return (
        archive_dir,
        write_archives(
            spark.createDataFrame(ROWS, PAGES_SCHEMA),
            str(archive_dir),
            layout=SMALL_LAYOUT,
        )
        .sort("file")
        .collect(),
    )


def test_payloads_round_trip_and_duplicates_refer_to_largest_page_id(spark, written):
    records = {
        row.page_id: row for row in read_archives(spark, str(written[0])).collect()
    }
    canonical_ids = {html or "": page_id for page_id, _, html in ROWS}
    assert len(records) == len(ROWS)
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        record = records[page_id]
        canonical_id = canonical_ids[html or ""]
        assert (
            record.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        assert (
            record.record_type,
            record.refers_to,
            record.payload,
            record.payload_bytes,
        ) == (*expected, len(payload))
    assert (records[-43].url, records[-36].url) == (
        "urn:page:-43",
        "http://example.org/%C3%BC%20%0D%0AX:%20y",
    )


def test_files_are_range_partitioned_and_roll_over_by_compressed_size(written):
    archive_dir, manifest = written
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1 and not list(
        archive_dir.glob("*.tmp")
    )
    for entry, next_entry in zip(manifest, manifest[1:]):
        assert entry.last_page_id < next_entry.first_page_id
        assert entry.shard < next_entry.shard or entry.bytes >= SMALL_LAYOUT.file_bytes
    for entry in manifest:
        remaining = content = (archive_dir / entry.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        for _ in range(entry.records):
            assert len(content) - len(remaining) < SMALL_LAYOUT.file_bytes
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(remaining).startswith(
                b"WARC/1.1\r\nWARC-Type: "
            )
            remaining = decompressor.unused_data
        assert remaining == b""


def test_output_is_deterministic_across_input_order_and_task_retries(
    spark, written, tmp_path, monkeypatch
):
    original_write_file = warc._write_file

    def write_then_fail_first_attempt(*args):
        entry = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return entry

    monkeypatch.setattr(warc, "_write_file", write_then_fail_first_attempt)
    manifest = write_archives(
        spark.createDataFrame(ROWS[::-1], PAGES_SCHEMA).repartition(3),
        str(tmp_path),
        layout=SMALL_LAYOUT,
    )
    assert manifest.sort("file").collect() == written[1] and read_archive_bytes(
        tmp_path
    ) == read_archive_bytes(written[0])


def test_rejects_already_committed_output_directory(spark, written):
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(written[0]))


def test_handles_duplicate_rows_null_ids_small_payloads_and_corruption(spark, tmp_path):
    rows = [
        (1, "u", "same text"),
        (1, "u", "same text"),
        (None, None, "same text"),
        (2, "v", "same text"),
    ]
    pages = spark.createDataFrame(
        [*rows, (3, "w", "x"), (4, "w", "x")], PAGES_SCHEMA
    ).selectExpr("*", "0 AS key", "1 AS text")
    [entry] = write_archives(pages, str(tmp_path), min_revisit_bytes=2).collect()
    records = read_archives(spark, str(tmp_path))
    revisits = [(None, 2), (1, 2), (1, 2)]
    responses = [(2, None), (3, None), (4, None)]
    assert records.select("page_id", "refers_to").collect() == revisits + responses
    path = tmp_path / entry.file
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"same text", b"fake text")
        )
    )
    with pytest.raises(Exception, match="is damaged"):
        records.collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
