"""Order MinHash: sketches that match when texts share shingles in the same order.

Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from dataclasses import dataclass

import numpy as np

from thermogrid.llm import shingles
from thermogrid.llm.alignment import is_within_edit_distance

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Detects near-duplicates: texts whose shingle sequences have an edit similarity of at least `similarity`.

    Edit similarity is 1 - edit distance / longer length. At 0.8, two thirds of all shingles are
    shared and in order, so a band of three `samples` matches with probability at least 0.3, and the
    false negative rate across 24 `bands` is about 1 in 5,000. At 0.9 it is 1 in 10⁸.
    """

    similarity: float = 0.8
    width: int = shingles.SHINGLE_WIDTH
    samples: int = 3
    bands: int = 24

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.width, self.samples, self.bands) < 1
        ):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and all counts at least 1."
            )

    def band_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an LSH key per text and band: a hash of its lowest-ranked occurrence-indexed shingles, in text order."""
        occurrence_hashes = shingles.hash_with_occurrence_index(hashes, offsets)
        positions = np.arange(len(hashes), dtype=np.uint64)
        keys = np.empty((len(offsets) - 1, self.bands), np.uint64)
        packed_ranks = np.empty_like(occurrence_hashes)
        for band, multiplier in enumerate(
            shingles.splitmix64(np.arange(self.bands)) | np.uint64(1)
        ):
            # Pack the rank into the high 32 bits and the position into the low 32, so the min also gives the argmin.
            np.multiply(occurrence_hashes, multiplier, out=packed_ranks)
            packed_ranks &= ~_LOW_32_BITS_MASK
            packed_ranks |= positions
            min_positions = []
            for _ in range(self.samples):
                min_positions.append(
                    np.minimum.reduceat(packed_ranks, offsets[:-1]) & _LOW_32_BITS_MASK
                )
                packed_ranks[min_positions[-1]] |= ~_LOW_32_BITS_MASK
            keys[:, band] = multiplier
            for sample_positions in np.sort(min_positions, axis=0):
                keys[:, band] = shingles.splitmix64(
                    keys[:, band] ^ hashes[sample_positions]
                )
        return keys.view(np.int64)

    def allowed_edits(self, length: int) -> int:
        return int((1 - self.similarity) * length + 1e-9)

    def are_near(self, a: np.ndarray, b: np.ndarray) -> bool:
        return is_within_edit_distance(a, b, self.allowed_edits(max(len(a), len(b))))
