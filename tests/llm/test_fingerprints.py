import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_random_words,
    sample_texts,
)
from thermogrid.llm import shingles
from thermogrid.llm.fingerprints import ScaledSketch, containment, resemblance

SKETCH = ScaledSketch()


def test_shingle_hashes_match_iff_words_match():
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, *sample_texts(), "A b", "a\nB ", "b a"]
    ]
    hashes, offsets = shingles.hash_shingles(pa.array(texts))
    words_by_doc = [text.encode().lower().split() for text in texts]
    expected_shingles = [
        tuple(words[i : i + 5])
        for words in words_by_doc
        for i in range(max(len(words) - 4, 1))
    ]
    assert (
        len(set(zip(expected_shingles, hashes.tolist(), strict=True)))
        == len(set(expected_shingles))
        == len(set(hashes.tolist()))
    )
    assert offsets[-1] == len(expected_shingles)


def test_fingerprint_keeps_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, *sample_texts()]
    for text, row in zip(
        texts,
        collect_by_doc_id(SKETCH.fingerprint_documents(documents(spark, texts))),
        strict=True,
    ):
        hashes = sorted(
            {
                value >> 1
                for value in shingles.hash_shingles(pa.array([text or ""]))[0].tolist()
            }
        )
        assert row.fingerprint == (
            [value for value in hashes if value < 2**60] or hashes[:1]
        )


def test_containment_detects_passage_in_long_document(spark):
    source_words = generate_random_words(100_000, 1)
    unrelated_words = generate_random_words(1000, 2)
    passages_df = documents(
        spark,
        map(
            " ".join,
            [
                source_words[500:800],
                source_words[:1000] + unrelated_words,
                unrelated_words,
                source_words[:50_000],
            ],
        ),
    )
    passage_fingerprint = SKETCH.fingerprint(F.col("text"))
    source_fingerprint = SKETCH.fingerprint(F.lit(" ".join(source_words)))
    pairs_df = passages_df.select(
        "doc_id", passage_fingerprint.alias("a"), source_fingerprint.alias("b")
    )
    rows = collect_by_doc_id(
        pairs_df.select(
            "doc_id",
            containment(pairs_df.a, pairs_df.b),
            resemblance(pairs_df.a, pairs_df.b),
        )
    )
    assert [row[1] for row in rows] == [1, pytest.approx(0.5, abs=0.1), 0, 1]
    assert [row[2] for row in rows] == pytest.approx([0.003, 0.01, 0, 0.5], abs=0.02)


def test_merged_fingerprints_match_full_text_fingerprint(spark):
    cases = [(generate_random_words(900, 3), 400), (list("abcdef"), 5)]
    splits = [
        (words[:split_index], words[split_index - 4 :], words)
        for words, split_index in cases
    ]
    df = spark.createDataFrame(
        [tuple(map(" ".join, split)) for split in splits],
        "a string, b string, whole string",
    )
    dense_sketch = ScaledSketch(scale=2)
    df = df.select(
        dense_sketch.fingerprint(df.a), *map(SKETCH.fingerprint, (df.b, df.whole))
    ).toDF(*df.columns)
    assert all(
        merged == expected
        for merged, expected in df.select(SKETCH.merge(df.a, df.b), "whole").collect()
    )
