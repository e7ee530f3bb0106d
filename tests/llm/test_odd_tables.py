"""Test that operators handle empty tables, null IDs, duplicate rows and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, sample_texts
from thermogrid.llm import (
    language_model,
    licenses,
    near_duplicates,
    packing,
    pieces,
    quality,
    secrets,
    token_counts,
)
from thermogrid.llm.corpus import resolve_tokenizer_path
from thermogrid.llm.fingerprints import ScaledSketch
from thermogrid.llm.mixing import ModelConfig

PER_ROW_TRANSFORMS = {
    "licenses": licenses.scan_licenses,
    "quality": quality.assess_quality,
    "secrets": secrets.scan_secrets,
    "fingerprints": ScaledSketch().fingerprint_documents,
    "pieces": lambda docs: pieces.encode(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ),
    "packing": lambda docs: packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), 2
    ),
    "token_counts": lambda docs: token_counts.count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json")
    ),
    "language_model": lambda docs: language_model.score(
        docs, language_model.train(docs, ModelConfig(table_bits=14))
    ),
}
CONFLICTING_COLUMNS = "row words seen spans tokens known matches kept verdict score ids n n_tokens start key redacted a.b".split()


def with_conflicting_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS)
def test_returns_one_result_per_input_row(spark, name):
    docs = documents(
        spark, ["one text", "one text", None, "other", "no id"], [1, 1, 2, 2, None]
    ).coalesce(1)
    assert Counter(
        row.doc_id
        for row in PER_ROW_TRANSFORMS[name](with_conflicting_columns(docs)).collect()
    ) == {1: 2, 2: 2, None: 1}
    assert PER_ROW_TRANSFORMS[name](documents(spark, [])).collect() == []


def test_empty_table_has_no_duplicates(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [quality.keep_good, secrets.redact_secrets])
def test_clean_rows_pass_through_unchanged(spark, operator):
    text = "It was a quiet day in the town, and nobody had much to say about it."
    docs = with_conflicting_columns(documents(spark, [text] * 3, [1, 1, None]))
    result = operator(docs)
    assert result.dtypes == docs.dtypes and result.collect() == docs.collect()


@pytest.mark.parametrize(
    "operator", [licenses.scan_licenses, quality.keep_good, secrets.redact_secrets]
)
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, operator):
    plan = (
        operator(documents(spark, sample_texts()[:3]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
        if keyword in plan
    ]
