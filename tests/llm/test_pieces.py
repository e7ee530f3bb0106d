import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    sample_texts,
)
from thermogrid.llm import piece_models, pieces
from thermogrid.llm.corpus import resolve_tokenizer_path

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [*"ab e1.é😀▁ \n\t", "   ", " the", "<s>", "<0x41>", "<unk>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


def build_unigram_model() -> bytes:
    """Serialize a synthetic unigram model that uses byte fallback and collapses repeated spaces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "▁": -2.0,
        "a": -3.1,
        "b": -3.27,
        "e": -3.5,
        "t": -4.0,
        "h": -4.1,
        "ab": -4.13,
        "▁a": -3.9,
        "▁the": -2.5,
    }
    entries = [
        ("<unk>", 0, piece_models.UNKNOWN),
        ("<s>", 0, piece_models.CONTROL),
        ("</s>", 0, piece_models.CONTROL),
    ]
    entries += [(f"<0x{byte:02X}>", 0, piece_models.BYTE) for byte in range(256)]
    entries += [(piece, score, piece_models.NORMAL) for piece, score in scores.items()]
    encoded_entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    return (
        b"".join(encoded_entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@cache
def codec(algorithm):
    return pieces.Codec(
        (
            build_unigram_model()
            if algorithm == "unigram"
            else Path(resolve_tokenizer_path(MODEL)).read_bytes()
        ),
        1,
    )


def test_encode_and_decode_match_sentencepiece_on_full_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *sample_texts(), "A long text, 長い. " * 10_000]
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))
    encoded = pieces.encode(
        documents(spark, texts).coalesce(2), resolve_tokenizer_path(MODEL)
    )
    decoded = collect_by_doc_id(pieces.decode(encoded, resolve_tokenizer_path(MODEL)))
    for text, encoded_row, decoded_row in zip(
        texts, collect_by_doc_id(encoded), decoded, strict=True
    ):
        assert encoded_row.ids == reference.encode(text or "") and encoded_row.parity
        assert decoded_row.text == reference.decode(encoded_row.ids)
        assert (
            encoded_row.round_trip
            == (decoded_row.text == (text or ""))
            == ("▁" not in (text or ""))
        )


@pytest.mark.parametrize("algorithm", ["bpe", "unigram"])
@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_converted_tokenizer_matches_sentencepiece(algorithm, texts):
    if algorithm == "unigram":
        texts = [text.replace("▁", "") for text in texts]
    ids, parity = codec(algorithm).encode(pa.array(texts))
    reference = codec(algorithm).original
    assert ids.to_pylist() == reference.encode(texts) and parity.all()
    assert codec(algorithm).decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_parity_mismatch_is_flagged_and_corrected():
    broken_codec = pieces.Codec(build_unigram_model(), 1)
    broken_codec.tokenizer.normalizer = None
    ids, parity = broken_codec.encode(pa.array(["the ab", ""]))
    assert ids.to_pylist() == broken_codec.original.encode(
        ["the ab", ""]
    ) and parity.tolist() == [False, True]


def test_decodes_null_special_and_invalid_ids(spark):
    token_id = codec("bpe").original.piece_to_id("▁the")
    id_lists = [
        None,
        [],
        [1, token_id, None, 2],
        [token_id, 10**6, -1],
        [token_id, 3 + 0xFF],
    ]
    encoded = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    rows = collect_by_doc_id(pieces.decode(encoded, resolve_tokenizer_path(MODEL)))
    assert [row.text for row in rows] == ["", "", "the", "the ⁇  ⁇ ", "the�"]


def test_rejects_truncated_model_file():
    with pytest.raises(ValueError, match="damaged"):
        piece_models.parse_model(build_unigram_model()[:-3])
