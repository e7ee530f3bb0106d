"""FracMinHash fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

See Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash and minimum
metagenome covers", 2022. Unlike a fixed-size sketch, the fingerprint grows with its text. This supports
containment queries, such as finding a paragraph in a book, and merging fingerprints into that of their union.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm import batches, shingles
from thermogrid.llm.corpus import select_texts
from thermogrid.llm.expressions import let

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ScaledSketch:
    """Builds fingerprints that sample one in `scale` distinct `width`-word shingles, as ascending 63-bit hashes.

    If a text is so short that no hash falls below the threshold, its minimum hash is kept instead. This
    ensures that no fingerprint is empty and that two short texts can still be compared on one sample.
    """

    scale: int = 8
    width: int = shingles.SHINGLE_WIDTH

    def __post_init__(self):
        if self.scale < 1 or self.width < 1:
            raise ValueError("The scale and the width must be at least 1.")

    @property
    def highest(self) -> int:
        return (2**63 - 1) // self.scale

    def fingerprint_documents(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `fingerprint` for every row.

        Identical texts have the same fingerprint, as do null, empty and blank texts. Long texts are not
        truncated. Duplicate rows and null IDs get no special handling, and empty input returns no
        rows. No shuffle is required.
        """
        return select_texts(docs_df).select(
            "doc_id", self.fingerprint(F.col("text")).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        @F.arrow_udf("array<long>")
        def scaled_sketch(texts: pa.Array) -> pa.Array:
            slices = batches.runs(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
            sketches = [self._sketch(texts[row_slice]) for row_slice in slices]
            return pa.chunked_array(sketches, pa.list_(pa.int64())).combine_chunks()

        return scaled_sketch(F.coalesce(text, F.lit("")))

    def merge(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the union of both shingle sets. Finer-scale inputs are downsampled to this scale."""
        return let(
            F.sort_array(F.array_union(left, right)),
            lambda union: F.filter(
                union, lambda value, i: (value <= self.highest) | (i == 0)
            ),
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles.hash_shingles(texts, self.width)
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        thresholds = np.maximum(np.minimum.reduceat(hashes, offsets[:-1]), self.highest)
        row_ids = batches.offsets_to_segment_ids(offsets)
        indices = np.flatnonzero(hashes <= thresholds[row_ids])
        indices = indices[np.lexsort((hashes[indices], row_ids[indices]))]
        indices = indices[
            (np.diff(hashes[indices], prepend=-1) != 0)
            | (np.diff(row_ids[indices], prepend=-1) != 0)
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids[indices], np.arange(len(offsets))), hashes[indices]
        )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference, from their fingerprints."""
    return F.size(F.array_intersect(reference, query)) / F.size(query)


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: n_shared / (total_size - n_shared),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal hashes."""
    return F.array_join(F.transform(fingerprint, lambda value: F.hex(value)), ",")
