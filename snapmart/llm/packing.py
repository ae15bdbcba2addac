"""Pack documents into training sequences with Sum-of-Squares bin packing.

Let N[h] be the number of open windows (bins) at fill level h. Each document is placed at the level
that minimises the sum of N[h]^2 (Csirik et al., 2006). This keeps a few windows open at many
levels, so later documents often fill one exactly.

The algorithm is online and needs only the counts per level, so each partition is tokenized and
packed independently, in a single pass and without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import RaggedArray, to_binary_array, split_batches
from snapmart.llm.tasks import Batches, map_batches
from snapmart.llm.tokens import ID_TYPE, Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_INFEASIBLE = 2**62
# Use larger chunks than usual because the encoder scans its known words once per chunk.
_CHUNK_BYTES = 4 * 1024 * 1024


class PackingWindows:
    """The open windows of one partition, numbered from 0 and counted by fill level."""

    def __init__(self, size: int, max_padding: float) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self._max_padding = max_padding
        self._at_level: list[list[int]] = [[] for _ in range(size)]
        self._opened = 0
        self._tokens = 0

    def place(self, n_tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Place a document and yield ``(start, length, window, offset)`` for each piece."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.size)
            level = 0 if length == self.size else self._best_level(length)
            if level is None:
                # Filling a window at the most common level reduces the sum of squares the most.
                level = int(self.counts.argmax())
                length = self.size - level
            yield start, length, self._fill(level, length), level
            start += length

    def _best_level(self, length: int) -> int | None:
        """Return the best fill level (highest on a tie), 0 for a new window, or None if no fit."""
        from_counts = self.counts[: self.size - length + 1]
        to_counts = self.counts[length:]
        cost_delta = np.where(from_counts > 0, 1 - 2 * from_counts, _INFEASIBLE)
        if self._opened * self.size * (1 - self._max_padding) <= self._tokens:
            cost_delta[0] = 0
        cost_delta[:-1] += 2 * to_counts[:-1] + 1
        level = len(cost_delta) - 1 - int(cost_delta[::-1].argmin())
        return level if cost_delta[level] < _INFEASIBLE else None

    def _fill(self, level: int, length: int) -> int:
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        else:
            window = self._opened
            self._opened += 1
        if level + length < self.size:
            self._at_level[level + length].append(window)
            self.counts[level + length] += 1
        self._tokens += length
        return window


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` to each document, and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and the
    token ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.

    A long document fills whole sequences, and its remainder is packed like a short document. While
    the padding ratio exceeds ``max_padding``, a document that fits no open sequence is split
    instead of opening a new one. Padding therefore stays below that ratio plus one sequence per
    partition. With ``max_padding=1``, short documents are never split.

    Null or empty text produces only the EOS token. Duplicate rows are packed separately, a null
    ``doc_id`` is preserved, other columns are ignored, and empty input produces no pieces.
    """
    if sequence_length < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "sequence_length must be positive, and max_padding between 0 and 1."
        )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        windows = PackingWindows(sequence_length, max_padding)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            ids = encoder.value.encode(chunk["text"])
            ids_with_eos = RaggedArray.of(
                np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
            )
            yield _build_pieces_batch(chunk, ids_with_eos, windows)

    # Sort by a seeded hash to interleave sources and keep packing deterministic on task retries.
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .sortWithinPartitions(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "text")
        .withColumn(
            "first_sequence", F.shiftleft(F.spark_partition_id().cast("long"), 32)
        )
    )
    return map_batches(ordered, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one training row per sequence, with its padded ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pad = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.rpad(ids, sequence_length * ID_TYPE.itemsize, pad).alias("ids"),
    )


def _build_pieces_batch(
    docs: pa.RecordBatch, ids: RaggedArray, windows: PackingWindows
) -> pa.RecordBatch:
    placements = [
        (row_index, *piece)
        for row_index, n_tokens in enumerate(ids.lengths.tolist())
        for piece in windows.place(n_tokens)
    ]
    row_indices, start, length, window, offset = np.array(placements, np.int64).T
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "start": start,
            "length": length,
            "doc_tokens": ids.lengths[row_indices],
            "sequence_id": window + docs["first_sequence"][0].as_py(),
            "offset": offset,
            "ids": to_binary_array(RaggedArray.of(ids.values, length)),
        }
    )
