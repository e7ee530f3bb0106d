"""Helpers for processing Arrow text batches within a task, with bounded memory and no per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 5 << 20
_CALL_BATCH_SIZE = 2000


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit their total `text` size. Individual texts are never split."""
    for batch in batches:
        for row_slice in runs(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[row_slice]
        # Arrow's allocator retains freed buffers. Release them per batch, since doing so per slice is too slow.
        pa.default_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(counts)[offsets])


def cut(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the given byte positions. Return the non-empty parts and each text's offsets into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and line feeds that are guaranteed to follow a non-whitespace character.

    In UTF-8, all non-ASCII whitespace starts with the byte C2 (two bytes long) or E1 to E3 (three bytes long).
    """
    positions = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    lead_byte = data[positions - 3]
    return positions[
        (data[positions - 1] > 0x20)
        & (data[positions - 2] != 0xC2)
        & ((lead_byte < 0xE1) | (lead_byte > 0xE3))
    ]


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words and each text's offsets into them."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


class BatchMemoizer:
    """Applies an expensive function once per distinct string and caches up to `capacity` results.

    Cache misses only affect performance: the result is recomputed when needed.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        result_type: pa.DataType,
        capacity: int = 1 << 20,
    ):
        self.compute, self.capacity = compute, capacity
        self.keys = pa.array([], pa.large_binary())
        self.results = pa.array([], result_type)

    def __call__(self, items: pa.Array) -> pa.Array:
        encoded = items.cast(pa.large_binary()).dictionary_encode()
        distinct = encoded.dictionary
        n_cached = len(self.keys)
        # Look up the cached keys in this batch's distinct values, not the reverse, to keep the hash table small.
        cache_hits = pc.index_in(self.keys, distinct)
        indices = np.full(len(distinct), -1)
        indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        new_keys = distinct.filter(indices < 0)
        indices[indices < 0] = n_cached + np.arange(len(new_keys))
        new_results = (
            self.compute(new_keys[i : i + _CALL_BATCH_SIZE].to_pylist())
            for i in range(0, len(new_keys), _CALL_BATCH_SIZE)
        )
        results = pa.concat_arrays(
            [
                self.results,
                *(pa.array(chunk, self.results.type) for chunk in new_results),
            ]
        )
        # Frequent strings tend to appear early, so keep the earliest entries instead of evicting them.
        if (
            len(results) <= self.capacity
            and self.keys.nbytes + new_keys.nbytes <= 32 * self.capacity
        ):
            self.keys, self.results = pa.concat_arrays([self.keys, new_keys]), results
        return results.take(indices).take(encoded.indices)


def tallies(
    arrays: Iterable[pa.Array], column: str, max_buffered_rows: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Yield values in `column` with their partial counts `n`, pre-aggregated across arrays in a bounded buffer."""

    def merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(batches)
            .group_by(column, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([column, "n_sum"]).rename_columns([column, "n"]).to_batches()

    buffer = []
    for values in arrays:
        buffer.append(pa.record_batch(values.value_counts().flatten(), [column, "n"]))
        if sum(map(len, buffer)) >= max_buffered_rows:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
