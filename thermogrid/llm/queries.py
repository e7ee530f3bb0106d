"""Queries that run each operator with its production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.llm import (
    language_model,
    license_rules,
    licenses,
    near_duplicates,
    packing,
    pieces,
    quality,
    secrets,
    token_counts,
    warc,
    word_frequencies,
)
from thermogrid.llm.corpus import read_documents, read_pages, resolve_tokenizer_path
from thermogrid.sources.workspace import new_workspace_path

TOKEN_LIMIT = 1024
END_ID = 2


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the three most common license names."""
    scanned = licenses.scan_licenses(read_documents(spark, tables_dir))
    phrases = F.filter("matches", lambda match: match.kind == license_rules.PHRASE.name)

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.first_word).cast("long").alias("first_word"),
        F.array_max(phrases.first_word).cast("long").alias("last_word"),
        format_labels(phrases.label).alias("base_labels"),
        format_labels(F.concat(phrases.label, "labels")).alias("labels"),
        "score",
        format_labels(F.col("labels")).alias("resolved_labels"),
    )


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, with `sentencepiece` parity and round-trip checks."""
    encoded = pieces.encode(
        read_documents(spark, tables_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the positions of each document's tokens within 4,096-token training sequences."""
    return packing_layout(read_documents(spark, tables_dir)).drop("ids")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its token IDs and their checksum."""
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and word frequency models, with a 20% holdout."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_documents(spark, tables_dir)
    train_docs = docs.filter(~is_holdout)
    baseline = word_frequencies.score_words(
        docs, word_frequencies.count_words(train_docs)
    )
    scores = baseline.join(
        language_model.score(docs, language_model.train(train_docs)), "doc_id"
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id",
        is_holdout.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "bits_per_byte",
    )


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and whether it is the one to keep."""
    return near_duplicates.find_near_duplicates(read_documents(spark, tables_dir))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared workspace, then read back the record metadata."""
    archive_dir = new_workspace_path(spark, "archives")
    warc.write_archives(read_pages(spark, tables_dir), archive_dir)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = warc.read_archives(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "file"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = token_counts.count_tokens(
        read_documents(spark, tables_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from reference prose and quality filter result."""
    return quality.assess_quality(read_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern-matched spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != secrets.RANDOM_KIND)
    return secrets.scan_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        count_spans("assign"),
        count_spans("access"),
        count_spans("hex"),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )
