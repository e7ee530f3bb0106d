"""Helpers for loading the corpus tables and their tokenizer files."""

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.sources.tables import table_path

Tool = TypeVar("Tool")

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(tables_dir, "documents")
    )


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(tables_dir, "pages"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty())


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Tool], vocabulary: bytes
) -> Callable[[], Tool]:
    """Return a getter that tasks call to lazily build an object from a vocabulary file's bytes.

    The bytes are broadcast, so executors need no copy of the file. Each Python worker builds the
    object once and caches it, including its internal state, for as long as it retains the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["vocabulary"])
        return cache["tool"]

    return get_or_create
