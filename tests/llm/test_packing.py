"""Tests for sequence packing against the reference tokenizer and packing rule. All texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapmart.llm import queries, tokens
from snapmart.llm.packing import PackingWindows, assemble_sequences, pack_documents
from snapmart.llm.tokens import ID_TYPE, Encoder, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import get_physical_plan


def encode_texts(texts, vocabulary=queries.VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(segments):
    """Return the token count of each sequence, asserting that its segments are contiguous."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 400)
    rng = random.Random(7)
    parts = [
        "a",
        "Σ",
        "'s",
        "~",
        " ~ ",
        " ",
        "\n",
        "\u0301",
        "\u00a0",
        "9",
        "<|endoftext|>",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 500),
        *("".join(rng.choices(parts, k=9)) for _ in range(500)),
    ]
    encoder = Encoder(vocabulary_path(name))
    batches = (
        pa.array(texts)[start : start + 50] for start in range(0, len(texts), 50)
    )
    assert [
        ids.tolist() for batch in batches for ids in encoder.encode(batch)
    ] == encode_texts(texts, name)


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(8)
    windows = PackingWindows(20, max_padding=1)
    fill_levels = defaultdict(int)

    def compute_sum_of_squares(window, length):
        level_counts = Counter(
            {**fill_levels, window: fill_levels.get(window, 0) + length}.values()
        )
        return sum(count**2 for level, count in level_counts.items() if level < 20)

    for length in (rng.randint(1, 15) for _ in range(400)):
        candidates = [
            window for window, level in fill_levels.items() if level + length <= 20
        ]
        ((_, _, window, offset),) = windows.place(length)
        assert compute_sum_of_squares(window, length) == min(
            compute_sum_of_squares(w, length) for w in ["new", *candidates]
        )
        assert offset == fill_levels[window]
        fill_levels[window] += length


@pytest.mark.parametrize("length", [1, 1_025, 1_500, 2_048, 5_300])
def test_padding_is_bounded_even_if_no_two_documents_fit_together(length):
    windows = PackingWindows(2_048, max_padding=0.02)
    used_windows = {segment[2] for _ in range(500) for segment in windows.place(length)}
    assert 0.98 * 2_048 * (len(used_windows) - 1) <= 500 * length


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]),
        (None, "no id"),
        *[(99, "twice over")] * 2,
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    segments = pack_documents(
        docs, vocabulary_path(queries.VOCABULARY), 1, sequence_length=64
    )
    assert "Exchange" not in get_physical_plan(segments)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(segments, 7, 64).collect()
    }
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, ID_TYPE)[sequence.tokens :]
        assert padding.tolist() == [7] * (64 - sequence.tokens)
    actual = Counter()
    for segment in segments.collect():
        ids = np.frombuffer(sequences[segment.sequence_id].ids, ID_TYPE)[
            segment.offset :
        ]
        actual.update(
            (segment.doc_id, segment.start + i, ids[i]) for i in range(segment.length)
        )
    expected = zip(rows, encode_texts([text for _, text in rows]))
    assert actual == Counter(
        (row[0], i, token_id)
        for row, ids in expected
        for i, token_id in enumerate([*ids, 1])
    )


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_documents(
            documents(spark, []), vocabulary_path(queries.VOCABULARY), 1
        ).count()
        == 0
    )


def test_sequence_packing_job_covers_every_document_with_bounded_padding(
    spark, larger_sample_dir
):
    docs = read_rows(larger_sample_dir, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*ids, 1]
        for doc, ids in zip(docs, encode_texts([doc["text"] for doc in docs]))
    }
    segments = queries.sequence_packing(spark, larger_sample_dir).collect()
    packed_tokens = Counter()
    for segment in sorted(segments):
        token_ids = np.array(ids_by_doc[segment.doc_id], ID_TYPE)
        assert (segment.start, segment.doc_tokens) == (
            packed_tokens[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_tokens[segment.doc_id] += segment.length
    assert packed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 2_048 and sum(lengths) > 0.97 * 2_048 * len(lengths)
