"""Words, shingles and hashes of a whole Arrow batch at once, for the code inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays of a portion take about twenty times its text.
CHUNK_BYTES = 2 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length, laid end to end in one array."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of each row, modulo 2**64."""
        running = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, dtype=np.uint64, out=running[1:])
        return np.diff(running[self.offsets])

    def where(self, kept: np.ndarray) -> Self:
        """The same rows with only the marked values."""
        places = np.flatnonzero(kept)
        return type(self)(self.values[places], np.searchsorted(places, self.offsets))

    def as_longs(self) -> pa.Array:
        """The rows of 64-bit hashes as an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class WordSpans:
    """Where the words of some texts lie in their UTF-8 bytes. A line feed closes each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        closed = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        raw = utf8_bytes(closed)
        inside = (raw.values != 0x20) & ((raw.values < 0x09) | (raw.values > 0x0D))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return cls(raw.values, edges[0::2], edges[1::2], raw.offsets)

    def hashes(self) -> RaggedArray:
        """A 64-bit hash of every word, by text. Words are read in lanes of eight bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lanes = (self.ends - self.starts + 7) >> 3
        at = np.repeat(self.starts, lanes) + 8 * positions_within_rows(lanes)
        left = (np.repeat(self.ends, lanes) - at).view(np.uint64)
        own_bytes = eight_bytes_at[at] << (64 - 8 * np.minimum(left, 8))
        hashes = RaggedArray.of(mix64(own_bytes + left * _GOLDEN), lanes).sums()
        return RaggedArray(hashes, np.searchsorted(self.starts, self.text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of the rows of these lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def utf8_bytes(values: pa.Array) -> RaggedArray:
    """The bytes of strings or binary values without nulls, not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """The rows as a binary column that holds the bytes of their values."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def shingles(texts: pa.Array, width: int) -> RaggedArray:
    """The hash of every run of ``width`` words of each text, with A to Z in lower case.

    A text with fewer words has one shingle, its whole sequence. One without words has none.
    """
    words = WordSpans.of(pc.ascii_lower(texts)).hashes()
    gap, counts = width - 1, words.lengths
    # Zeros between the texts keep a run from reaching into the next one.
    spaced = np.zeros(len(words.values) + gap * (len(words) + 1), np.uint64)
    spaced[np.arange(len(words.values)) + gap * words.owners] = words.values
    runs = np.zeros(len(spaced) - gap, np.uint64)
    for step in range(width):
        runs *= _GOLDEN
        runs += spaced[step : step + len(runs)]
    per_text = np.maximum(counts - gap, np.minimum(counts, 1))
    first = words.offsets[:-1] + gap * np.arange(len(words))
    return RaggedArray.of(
        mix64(runs[np.repeat(first, per_text) + positions_within_rows(per_text)]),
        per_text,
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """The distinct ``shingles`` of each text, in ascending order."""
    rows = shingles(texts, width)
    for row in rows:
        row.sort()
    is_new = np.ones(len(rows.values) + 1, bool)
    is_new[1:-1] = rows.values[1:] != rows.values[:-1]
    is_new[rows.offsets] = True
    return rows.where(is_new[:-1])


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts that hold about ``size`` bytes each."""
    portion = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    cuts = np.flatnonzero(np.diff(portion, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(cuts.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by their ``text`` column so that a task's memory stays bounded."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], size):
            yield batch[rows]
            # A worker outlives its task, and Arrow would keep all that it has ever needed.
            pa.default_memory_pool().release_unused()
