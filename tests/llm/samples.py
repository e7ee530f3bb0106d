"""Small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.comparing import get_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\x0b\x0c ",
    "a",
    "  Leading and   trailing  \n\n",
    "tab\tand\u00a0no-break\u3000 ideographic \u2028 line\x85 next\x1c separator",
    "ΟΔΟΣ İstanbul \u212a ǅ ß ﬁ e\u0301 é, è! a×b",
    "😀 astral 𝒳 text 日本語のテキスト。",
    "it's 12,345.6 we'll 'quoted' <s> </s> <unk> <0x41> ▁ x▁ y",
    "one <|endoftext|> two  <|endoftext|><|startoftext|>three\n<|ENDOFTEXT|>",
    "nul\x00byte \ufeff mark \ufffd",
    "x" * 3000 + " " * 70 + "aaaaaaa ababababa",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with the given ids, or sequential ids starting at 0."""
    texts = list(texts)
    ids = list(range(len(texts)) if ids is None else ids)
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def collect_by_doc_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


@cache
def sample_texts(scale: str = "sf0.001") -> list[str]:
    """Return the texts of the sample documents table, ordered by `doc_id`."""
    return (
        pq.read_table(f"{get_data_dir(scale)}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write_documents(output_dir, texts: list[str | None]) -> str:
    """Write the texts to documents.parquet with sequential ids starting at 0, and return the directory path."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    return str(output_dir)


def generate_random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlucm", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
