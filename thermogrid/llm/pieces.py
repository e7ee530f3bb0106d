"""SentencePiece encoding and decoding with the `tokenizers` library, checked for parity with `sentencepiece`."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from thermogrid.llm import batches, piece_models
from thermogrid.llm.corpus import cache_per_worker, select_texts

_TOKEN_ID_DTYPE = np.dtype(np.int32)
_VERIFIED_IDS_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "differs": pa.int8()})


def encode(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode each row with a unigram or BPE model, returning `doc_id`, token `ids` and two validation flags.

    `parity` is true if the `sentencepiece` library produced the same IDs for every word; on a
    mismatch, its IDs are used. `round_trip` is true if decoding the IDs reproduces the text.

    Null or empty text has no tokens, long text is not truncated, and a literal `<s>` is treated as
    plain text. Duplicate rows and null-ID rows are encoded as usual, and empty input returns no rows.
    No shuffle is required. Each task encodes a distinct word once, in batches on `threads` threads.
    """
    get_codec = cache_per_worker(
        docs.sparkSession,
        partial(Codec, threads=threads),
        Path(model_path).read_bytes(),
    )

    def encode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(batch_iter):
            ids, parity = get_codec().encode(batch["text"])
            round_trip = pc.equal(get_codec().decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "parity": parity,
                    "round_trip": round_trip,
                }
            )

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, parity boolean, round_trip boolean",
    )


def decode(encoded: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null arrays, null elements and control pieces produce no text. Byte pieces that form invalid UTF-8
    decode to one replacement character per byte, and out-of-vocabulary IDs decode to the unknown token.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession,
        partial(Codec, threads=threads),
        Path(model_path).read_bytes(),
    )

    def decode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            sizes = pc.list_value_length(batch["ids"]).to_numpy()
            for rows in batches.runs(
                sizes, batches.SLICE_BYTES // _TOKEN_ID_DTYPE.itemsize
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": get_codec().decode(batch["ids"][rows]),
                    }
                )

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class Codec:
    """SentencePiece encoder and decoder for a single task."""

    def __init__(self, model_file: bytes, threads: int):
        # `tokenizers` reads this variable to size its thread pool on first use in a process.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self.threads = threads
        self.model = piece_models.parse_model(model_file)
        self.by_word = self.model.stops_at_spaces
        self.tokenizer = piece_models.build_tokenizer(self.model)
        self.original = SentencePieceProcessor(model_proto=model_file)
        self.starts_word = np.array(
            [piece.startswith(piece_models.SPACE_MARKER) for piece in self.model.pieces]
        )
        self.has_text = np.array(self.model.kinds) != piece_models.CONTROL
        self.ids_of = batches.BatchMemoizer(self._encode_parts, _VERIFIED_IDS_TYPE)
        self.text_of = batches.BatchMemoizer(self._decode_parts, pa.large_string())

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        data, offsets = batches.flatten_text_bytes(texts)
        spaces = _find_inner_spaces(data, offsets) if self.by_word else offsets[:0]
        # Drop the space before each word, since the dummy prefix restores it.
        parts, part_offsets = batches.cut(
            np.delete(data, spaces),
            offsets - np.searchsorted(spaces, offsets),
            spaces - np.arange(len(spaces)),
        )
        id_lists, mismatches = self.ids_of(parts).flatten()
        ids = pa.ListArray.from_arrays(
            id_lists.offsets.take(part_offsets), id_lists.flatten()
        )
        return ids, batches.sum_segments(mismatches.to_numpy(), part_offsets) == 0

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.has_text)), ids, self.original.unk_id()
        ).astype(_TOKEN_ID_DTYPE)
        mask = self.has_text[ids]
        offsets = batches.sizes_to_offsets(mask)[
            batches.sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        ids = ids[mask]
        itemsize = _TOKEN_ID_DTYPE.itemsize
        word_starts = np.flatnonzero(self.starts_word[ids])
        parts, part_offsets = batches.cut(
            ids.view(np.uint8), offsets * itemsize, word_starts * itemsize
        )
        data, byte_offsets = batches.flatten_text_bytes(self.text_of(parts))
        texts = batches.from_bytes(data, byte_offsets[part_offsets]).cast(pa.string())
        if not (self.model.dummy_prefix or self.model.squeeze_spaces):
            return texts
        has_prefix = np.append(self.starts_word[ids], False)[offsets[:-1]]
        return pc.if_else(has_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts)

    def _encode_parts(self, parts: list[bytes]) -> list[tuple[list[int], int]]:
        texts = [part.decode() for part in parts]
        actual = (
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )
        expected = self.original.encode(texts, num_threads=self.threads)
        return [
            (ids, 0) if ids == expected_ids else (expected_ids, 1)
            for ids, expected_ids in zip(actual, expected)
        ]

    def _decode_parts(self, parts: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch(
            [memoryview(part).cast(_TOKEN_ID_DTYPE.char).tolist() for part in parts]
        )


def _find_inner_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that follow a word, excluding the first and last byte of each text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    word_ends = batches.find_word_ends(data)
    return word_ends[
        (data[word_ends] == 0x20)
        & ~is_boundary[word_ends]
        & ~is_boundary[word_ends + 1]
    ]
