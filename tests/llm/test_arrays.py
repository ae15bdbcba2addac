"""Compare executor-side array operations with pure Python references on synthetic texts."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    mix64,
    shingle_sets,
    iter_chunk_slices,
)
from snapmart.llm.count_tree import CountTree
from snapmart.llm.signatures import SignatureGenerator
from snapmart.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_prose,
    get_shingles,
    split_words,
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
few_letters = st.lists(st.none() | st.text("aAbé\x00 \n\t", max_size=40), max_size=8)
thresholds = st.sampled_from(
    [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)


@st.composite
def overlapping_sets(draw):
    """Generate variants of a base set so that many pairs fall near any similarity threshold."""
    base_set = set(range(draw(st.integers(1, 70))))
    changes = draw(
        st.lists(st.sets(st.integers(0, 80), max_size=12), min_size=2, max_size=24)
    )
    return [variant for change in changes if (variant := base_set ^ change)] or [
        base_set
    ]


def hash_and_sort(values):
    return np.sort(mix64(np.array(sorted(values), np.int64)))


def is_similar(a, b, threshold):
    return len(a & b) >= threshold * len(a | b)


@deterministic_settings
@given(few_letters)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = EDGE_CASE_TEXTS + texts
    hashes = WordSpans.of(pa.array(["left out", *texts])[1:]).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@deterministic_settings
@given(few_letters, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, shingle_size):
    actual = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    expected = [get_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("size", [1, 40, 10**6])
def test_chunk_slices_cover_every_text_once(size):
    texts = pa.array(EDGE_CASE_TEXTS)
    assert [
        text
        for chunk in iter_chunk_slices(texts, size)
        for text in texts[chunk].to_pylist()
    ] == EDGE_CASE_TEXTS


@deterministic_settings
@given(overlapping_sets(), thresholds, st.sets(st.integers(0, 80)))
def test_similar_sets_share_signature_regardless_of_frequent_shingles(
    sets, threshold, frequent_shingles
):
    generator = SignatureGenerator(
        threshold,
        hash_and_sort(frequent_shingles),
        (np.arange(len(frequent_shingles)) % 9 + 1).astype(np.int8),
    )
    hashed_sets = RaggedArray.of(
        np.concatenate([hash_and_sort(s) for s in sets]),
        np.array([len(s) for s in sets]),
    )
    signatures = [set(row.tolist()) for row in generator.sign(hashed_sets)]
    for (a, signatures_a), (b, signatures_b) in combinations(zip(sets, signatures), 2):
        assert signatures_a & signatures_b or not is_similar(a, b, threshold)


def test_texts_sharing_only_boilerplate_share_no_signatures():
    boilerplate = generate_prose("passage", 100)
    sets = shingle_sets(
        pa.array([f"{boilerplate} {generate_prose(i, 100)}" for i in range(300)]), 5
    )
    frequent_shingles = shingle_sets(pa.array([boilerplate]), 5).values
    signatures = (
        SignatureGenerator(
            Fraction(4, 5),
            frequent_shingles,
            np.full(len(frequent_shingles), 8, np.int8),
        )
        .sign(sets)
        .values
    )
    assert len(set(signatures.tolist())) == len(signatures)


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        labels = [
            min(labels[a], labels[b]) if x in (labels[a], labels[b]) else x
            for x in labels
        ]
    return labels


@deterministic_settings
@given(overlapping_sets(), thresholds)
def test_count_tree_components_match_brute_force(sets, threshold):
    all_indices = np.arange(len(sets))
    tree = CountTree([hash_and_sort(s) for s in sets], all_indices, threshold)
    edges = list(tree.links(all_indices, all_indices))
    similar_pairs = [
        p
        for p in combinations(all_indices, 2)
        if is_similar(sets[p[0]], sets[p[1]], threshold)
    ]
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), similar_pairs
    )
    assert len(edges) < len(sets)


def test_count_tree_bound_prunes_nearly_all_candidate_pairs(monkeypatch):
    original = generate_prose("original", 300)
    texts = [edited(original, 1, i) for i in range(200)] + [
        generate_prose(i, 300) for i in range(200)
    ]
    verify_calls = []
    original_verify = CountTree._verify
    monkeypatch.setattr(
        CountTree,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    all_indices = np.arange(len(texts))
    tree = CountTree(
        list(shingle_sets(pa.array(texts), 5)), all_indices, Fraction(4, 5)
    )
    assert len(list(tree.links(all_indices, all_indices))) == len(verify_calls) == 199


@deterministic_settings
@given(st.text("abc", max_size=60), st.text("abcd", max_size=60))
def test_suffix_automaton_phrase_count_matches_substring_search(reference_text, text):
    n_phrases, start = 0, 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text)
            and text[start : start + length + 1] in reference_text
        ):
            length += 1
        n_phrases, start = n_phrases + 1, start + length
    padded_column = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert SuffixAutomaton.of(reference_text.encode()).count_phrases(
        padded_column
    ).tolist() == [n_phrases]
