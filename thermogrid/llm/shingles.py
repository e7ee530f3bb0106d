"""64-bit hashing of word shingles (overlapping word n-grams)."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from thermogrid.llm import batches

SHINGLE_WIDTH = 5
HASH_DTYPE = np.dtype(np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_shingles(
    texts: pa.Array, width: int = SHINGLE_WIDTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and each text's offsets into it.

    Words are split on ASCII whitespace, and the case of A-Z is ignored. A text with fewer than `width`
    words, including an empty one, produces a single shingle of all its words.
    """
    words, word_offsets = batches.words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()),
        np.uint64,
        len(encoded.dictionary),
    )
    n_words = np.diff(word_offsets)
    n_padding = np.maximum(width - n_words, 0)
    padded_hashes = np.insert(
        vocab_hashes[encoded.indices.to_numpy()],
        np.repeat(word_offsets[1:], n_padding),
        0,
    )

    rolling_hashes = np.zeros(len(padded_hashes), np.uint64)
    for step in range(width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes[: len(padded_hashes) - step] += padded_hashes[step:]
    cross_boundary_indices = (
        np.cumsum(n_words + n_padding)[:, None] - np.arange(1, width)
    ).ravel()
    return splitmix64(
        np.delete(rolling_hashes, cross_boundary_indices)
    ), batches.sizes_to_offsets(n_words + n_padding - width + 1)


def hash_with_occurrence_index(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences in the same text."""
    keys = shingles + np.repeat(
        splitmix64(np.arange(len(offsets) - 1)), np.diff(offsets)
    )
    # Duplicate shingles are rare, so find them by hashing and sort only those.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    duplicate_positions = np.flatnonzero(np.bincount(codes)[codes] > 1)
    duplicate_positions = duplicate_positions[
        np.argsort(codes[duplicate_positions], kind="stable")
    ]
    occurrence_index = np.arange(len(duplicate_positions)) - np.searchsorted(
        codes[duplicate_positions], codes[duplicate_positions]
    )
    rehash_positions = duplicate_positions[occurrence_index > 0]
    indexed_hashes = shingles.copy()
    indexed_hashes[rehash_positions] = splitmix64(
        shingles[rehash_positions]
        + occurrence_index[occurrence_index > 0].astype(np.uint64)
    )
    return indexed_hashes
