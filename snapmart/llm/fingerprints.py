"""Document fingerprints using densified one-permutation b-bit MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin probes the other bins in its own random order and copies the first
non-empty one (optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are
stored, and ``likeness`` corrects for the resulting chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.llm.arrays import RaggedArray, mix64, shingles, iter_chunk_slices
from snapmart.llm.tasks import map_values

_EMPTY = 2**64 - 1


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match.

    The default uses 128 bytes and estimates a similarity of 0.8 with a standard error of 0.03.
    Both public methods return column expressions, so they need no shuffle and are unaffected by
    empty input, duplicate rows or extra columns.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an ``array<bigint>``.

        Differences in whitespace and ASCII case are ignored. A text shorter than ``shingle_words``
        is treated as one shingle. Null and blank texts all have the same fingerprint.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            packed = np.empty((len(texts), self.bins * self.bits // 64), np.uint64)
            for chunk in iter_chunk_slices(texts):
                packed[chunk] = self._pack(
                    self._densify(self._bin_minima(texts[chunk]))
                )
            return RaggedArray.of(packed.ravel(), np.full(*packed.shape)).as_longs()

        return map_values(text, fingerprint_batch, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = int(np.uint64(_EMPTY // (2**self.bits - 1)).view(np.int64))

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 2**power)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask).cast("long")))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        expected_if_unrelated = self.bins * (1 - 2.0**-self.bits)
        estimate = F.greatest(F.lit(0.0), 1 - mismatches / expected_if_unrelated)
        return F.when(F.isnotnull(left) & F.isnotnull(right), estimate)

    def _bin_minima(self, texts: pa.Array) -> np.ndarray:
        shingle_hashes = shingles(texts, self.shingle_words)
        permuted = mix64(shingle_hashes.values ^ mix64(np.array([self.seed])))
        bin_indices = ((permuted >> 32) * self.bins >> 32).view(np.int64)
        minima = np.full(len(shingle_hashes) * self.bins, _EMPTY, np.uint64)
        np.minimum.at(minima, shingle_hashes.owners * self.bins + bin_indices, permuted)
        return minima.reshape(len(shingle_hashes), self.bins)

    def _densify(self, minima: np.ndarray) -> np.ndarray:
        is_filled, dense = minima != _EMPTY, minima.copy()
        probe_order = (
            mix64(np.arange(self.bins**2)).reshape(self.bins, self.bins).argsort(axis=0)
        )
        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for probe in probe_order:
            source_bins = probe[empty_bins]
            found = is_filled[rows, source_bins]
            dense[rows[found], empty_bins[found]] = minima[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return dense

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        # Mix in the bin index so that densified copies of one hash collide independently.
        low_bits = mix64(minima ^ mix64(np.arange(self.bins))) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (low_bits.reshape(len(minima), -1, len(shifts)) << shifts).sum(axis=2)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))
