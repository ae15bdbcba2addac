"""Compare MinHash estimates with exact Jaccard similarity on synthetic texts."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from snapmart.llm.fingerprints import MinHash, to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    get_shingles,
    table,
    with_conflicting_columns,
)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = table(
        spark,
        "no int, a string, b string",
        ((i, *pair) for i, pair in enumerate(pairs)),
    )
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return [row[1] for row in sorted(pairs_df.select("no", similarity).collect())]


def jaccard(a, b):
    a, b = get_shingles(a, 5), get_shingles(b, 5)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(512, bits=1), MinHash(bits=16, seed=3)]
)
@pytest.mark.parametrize("n_words", [24, 2_000])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, minhash, n_words):
    texts = [generate_prose(i, n_words) for i in range(150)]
    pairs = [
        (text, edited(text, 1 + i % 3 * n_words // 24, i))
        for i, text in enumerate(texts)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, pairs, minhash), pairs)
    ]
    assert abs(fmean(errors)) < 0.015
    assert fmean(map(abs, errors)) < 0.05


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{i}", f"b{i}") for i in range(300)]))
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix = generate_prose("start", 60_000)
    pair = (
        f"{prefix} {generate_prose(1, 60_000)}",
        f"{prefix} {generate_prose(2, 60_000)}",
    )
    assert estimate_similarities(spark, [pair]) == pytest.approx([1 / 3], abs=0.1)


def test_equal_normalized_texts_have_equal_fingerprints(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("A  b\nc", "a B c"),
        (None, "word"),
    ]
    *match_scores, mismatch_score = estimate_similarities(spark, pairs)
    assert set(match_scores) == {1.0} and mismatch_score < 0.1

    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 3)
    ).repartition(5)
    fingerprint_rows = (
        docs_df.select("text", to_hex(MinHash().fingerprint("text")))
        .distinct()
        .collect()
    )
    assert [len(row[1]) for row in fingerprint_rows] == [256] * len(EDGE_CASE_TEXTS)
    assert (
        docs_df.where(F.lit(False)).select(MinHash().fingerprint("text")).count() == 0
    )


def test_fingerprint_bit_length_must_be_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=100, bits=1)
