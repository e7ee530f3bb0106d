"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing", 2006.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermogrid.llm import batches
from thermogrid.llm.corpus import cache_per_worker, select_texts
from thermogrid.llm.vocabularies import TextSplitter

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack it into sequences of at most `window` tokens.

    Returns one row per piece: its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers. Only
    documents longer than the window are split, into full sequences and a remainder packed as usual.

    Null or empty text produces only `end_id`. Duplicate rows are each packed, null IDs are passed
    through, and empty input returns no rows. Each partition is packed independently in ID order,
    without a shuffle, so task retries produce the same sequences.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_bytes()
    )

    def pack_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(
            window, first_id=TaskContext.get().partitionId() << 32
        )
        for batch in batches.split_batches_by_text_size(batch_iter):
            ids, token_offsets = get_encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(token_offsets)
            piece_offsets = batches.sizes_to_offsets(-(-doc_lengths // window))
            doc_indices = batches.offsets_to_segment_ids(piece_offsets)
            starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            sequence_ids, sequence_offsets = zip(
                *map(open_sequences.place, lengths.tolist())
            )
            pieces = batches.from_bytes(
                ids.view(np.uint8),
                batches.sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": sequence_offsets,
                    "ids": pieces.cast(pa.binary()),
                }
            )

    return (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: `n_tokens`, piece `offsets` and padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        concatenated,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


class OpenSequences:
    """Tracks a task's partially filled sequences by fill level (token count)."""

    def __init__(self, window: int, first_id: int = 0):
        self.window = window
        self.at_level = np.zeros(window + 1, np.int32)
        self.waiting: dict[int, list[int]] = defaultdict(list)
        self.new_ids = count(first_id)

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence ID and the offset within it."""
        level = self.best_level(size)
        if level:
            self.at_level[level] -= 1
            sequence_id = self.waiting[level].pop()
        else:
            sequence_id = next(self.new_ids)
        if level + size < self.window:
            self.at_level[level + size] += 1
            self.waiting[level + size].append(sequence_id)
        return sequence_id, level

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding a piece minimizes the sum of squared counts.

        Ties go to the highest level. Level 0 opens a new sequence. Empty and full sequences are not counted.
        """
        source_counts = self.at_level[: self.window - size + 1]
        target_counts = self.at_level[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


class _Encoder:
    """Tokenizes texts, caching the result for each distinct word."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter = TextSplitter(self.tokenizer)
        self.ids_of = batches.BatchMemoizer(
            self._encode_parts, pa.large_list(pa.uint32())
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        parts, part_offsets = self.splitter.parts(texts)
        id_lists = self.ids_of(parts)
        offsets = id_lists.offsets.to_numpy()[part_offsets]
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return ids, offsets + np.arange(len(offsets))

    def _encode_parts(self, parts: list[bytes]) -> pa.Array:
        texts = [part.decode() for part in parts]
        encoded = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(parts) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoded.ids, pa.uint32())
        )
