import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    sample_texts,
    write_documents,
)
from thermogrid.llm import batches, queries, token_counts
from thermogrid.llm.corpus import resolve_tokenizer_path

FRAGMENTS = [*"ab e1'.,!×é日 \n\t\r\x1c\x85\xa0　́", "  ", "the", "'s", "<|endoftext|>"]


@cache
def counter_and_library(name):
    definition = Path(resolve_tokenizer_path(name)).read_bytes()
    return token_counts._TokenCounter(definition), Tokenizer.from_buffer(definition)


def test_counts_match_reference_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts(),
        "ab" * 100_000,
        " a" * 1024,
        " a" * 1025,
    ]
    _, tokenizer = counter_and_library("byte_bpe_50k.json")
    rows = collect_by_doc_id(
        queries.document_token_counts(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert row[1:] == (len((text or "").encode()), expected, expected > 1024)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_splitting_preserves_token_counts(name, texts):
    counter, tokenizer = counter_and_library(name)
    assert counter.splitter.may_cut
    assert counter.count(pa.array(texts)).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_skips_splitting_when_tokenizer_merges_across_words():
    definition = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    definition["pre_tokenizer"]["use_regex"] = False
    modified_json = json.dumps(definition).encode()
    counter = token_counts._TokenCounter(modified_json)
    tokenizer = Tokenizer.from_buffer(modified_json)
    assert not counter.splitter.may_cut
    assert counter.count(pa.array(EDGE_CASE_TEXTS[1:])).tolist() == [
        len(tokenizer.encode(text)) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        token_counts.count_merges(
            list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
        )
        == 1
    )
    assert token_counts.count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        token_counts.count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_memoizer_respects_capacity_and_returns_correct_results():
    memoizer = batches.BatchMemoizer(
        lambda items: [len(item) for item in items], pa.int64(), capacity=2
    )
    for items in (["a", "bb", "ccc", "a"], [], ["ccc", "x" * 500, "bb"]):
        assert memoizer(pa.array(items, pa.string())).to_pylist() == [
            len(item) for item in items
        ]
        assert len(memoizer.keys) <= 2
