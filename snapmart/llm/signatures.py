"""Similarity join signatures: sufficiently similar shingle sets are guaranteed to share one.

If two sets have Jaccard similarity of at least t and the smaller has n shingles, they differ in at
most d = n (1 - t) / t shingles. When the shingles are hashed into more than 2d buckets, at most d
buckets differ. So, for any bucket order, the sets have an identical one among their first d + 1.

A signature is the hash of a bucket in this prefix. Buckets with many rare shingles come first, so
unrelated documents rarely share a signature, even if they share a phrase or a passage. The order
affects only the cost of a join, never its result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    CHUNK_BYTES,
    RaggedArray,
    mix64,
    split_batches,
    positions_within_rows,
    shingle_sets,
)
from snapmart.llm.tasks import Batches, map_batches
from snapmart.operators.sizing import materialize

# Maximum number of entries in the broadcast table of common shingles, at 9 bytes each.
_COMMON_SHINGLES = 2**21
_RARE_WEIGHT = 1024


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates shingle set signatures for a similarity threshold.

    ``common`` holds the sorted common shingle hashes, and ``levels`` holds log2 of their counts.
    """

    threshold: Fraction
    common: np.ndarray
    levels: np.ndarray

    def sign(self, sets: RaggedArray) -> RaggedArray:
        """Return the signatures of each set. An empty set has none.

        The bucket count is a power of two determined by the smaller set of a pair, so each set gets
        signatures for every bucket count that a match could use: usually one count, sometimes two.
        """
        sizes, t = sets.lengths, self.threshold
        min_match_sizes = -(-sizes * t.numerator // t.denominator)
        num_buckets = self._groups(sizes)
        min_buckets = self._groups(min_match_sizes)
        weights = self._weights(sets.values)
        set_indices = sets.owners
        signatures = [np.empty(0, np.uint64)]
        index_chunks = [np.empty(0, np.int64)]
        while (is_active := (num_buckets >= min_buckets) & (sizes > 0)).any():
            shingle_mask = is_active[set_indices]
            prefixes = self._first_groups(
                RaggedArray.of(sets.values[shingle_mask], sizes[is_active]),
                weights[shingle_mask],
                num_buckets[is_active],
            )
            signatures.append(prefixes.values)
            index_chunks.append(np.flatnonzero(is_active)[prefixes.owners])
            num_buckets = num_buckets // 2
        row_indices = np.concatenate(index_chunks)
        signatures_by_row = np.concatenate(signatures)[
            np.argsort(row_indices, kind="stable")
        ]
        return RaggedArray.of(
            signatures_by_row, np.bincount(row_indices, minlength=len(sets))
        )

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        t = self.threshold
        return sizes * (t.denominator - t.numerator) // t.numerator

    def _groups(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's bucket count: the smallest power of two that is at least 2 (d + 1)."""
        _, bit_length = np.frexp(self._most_differences(sizes))
        return 2 << bit_length.astype(np.int64)

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(shingles), _RARE_WEIGHT)
        indices = np.minimum(
            np.searchsorted(self.common, shingles), len(self.common) - 1
        )
        levels = np.where(self.common[indices] == shingles, self.levels[indices], 0)
        return np.maximum(_RARE_WEIGHT // (1 + 2 * np.arange(64)) ** 2, 1)[levels]

    def _first_groups(
        self, sets: RaggedArray, weights: np.ndarray, num_buckets: np.ndarray
    ) -> RaggedArray:
        buckets = RaggedArray.of(
            np.repeat(num_buckets, num_buckets) + positions_within_rows(num_buckets),
            num_buckets,
        )
        bucket_indices = sets.values.view(np.int64) & np.repeat(
            num_buckets - 1, sets.lengths
        )
        bucket_indices += np.repeat(buckets.offsets[:-1], sets.lengths)
        hashes = mix64(buckets.values)
        np.add.at(hashes, bucket_indices, sets.values)
        bucket_weights = np.bincount(bucket_indices, weights, len(hashes)).astype(
            np.int64
        )

        weight_order = np.argsort(
            (buckets.owners << 40) - bucket_weights, kind="stable"
        )
        prefix_lengths = np.minimum(
            self._most_differences(sets.lengths) + 1, num_buckets // 2
        )
        prefix_indices = weight_order[
            np.repeat(buckets.offsets[:-1], prefix_lengths)
            + positions_within_rows(prefix_lengths)
        ]
        return RaggedArray.of(hashes[prefix_indices], prefix_lengths)


def fit_signature_generator(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> SignatureGenerator:
    """Fit a signature generator by finding the common shingles in the corpus.

    Each task emits only the shingles that occur in multiple documents of a chunk, as common ones
    will. The most frequent are kept, up to ``_COMMON_SHINGLES``.
    """

    def count_repeated_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 2 * CHUNK_BYTES):
            shingles = np.sort(shingle_sets(chunk["text"], shingle_words).values)
            repeated, counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": repeated.view(np.int64), "documents": counts + 1}
            )

    shingle_levels = materialize(
        map_batches(
            docs.select("text"), count_repeated_shingles, "shingle long, documents long"
        )
        .groupBy("shingle")
        .agg(F.log2(F.sum("documents")).cast("tinyint").alias("level"))
    ).frame
    level_counts = sorted(
        shingle_levels.groupBy("level").count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in level_counts)
    top_levels = [
        level
        for (level, _), total in zip(level_counts, running_totals)
        if total <= _COMMON_SHINGLES
    ]
    table = shingle_levels.where(F.col("level").isin(top_levels)).toArrow()
    common = table["shingle"].to_numpy().view(np.uint64)
    order = common.argsort()
    return SignatureGenerator(
        threshold, common[order], table["level"].to_numpy()[order]
    )
