"""Tests for the co-trained quality classifier on held-out documents. All texts and labels are synthetic."""

import random
from statistics import fmean

import numpy as np
import pytest

from snapmart.llm.quality_classifier import CoTraining
from snapmart.llm.quality_views import LogisticModel, sigmoid
from snapmart.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(12)
    features = rng.normal(3, 1, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] - 3)
    model = LogisticModel.fit(features, labels.astype(int), penalty=1)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, -3], abs=0.2)


def test_content_view_learns_unlabelled_spam_from_metadata_view(spark):
    """A content farm produces two spam types. Only one is labelled; the other also appears in another source."""
    doc_types = [
        ("aeioubdfgklm", "press"),
        ("aeiouxyz", "farm"),
        ("cjhqwvnrst", "farm"),
    ]
    lengths = random.Random(13).choices(range(150, 250), k=630)
    doc_specs = enumerate(doc_types * 200 + [(doc_types[2][0], "elsewhere")] * 30)
    rows = [
        (i, generate_prose(i, lengths[i], letters), source, "en")
        for i, (letters, source) in doc_specs
    ]
    docs = table(spark, DOCS_SCHEMA, rows)
    labels = table(
        spark, LABELS_SCHEMA, [(i, 1 - i % 3) for i in range(300) if i % 3 < 2]
    )

    def compute_mean_content_score(exchanges):
        scores = (
            CoTraining(exchanges=exchanges).score(docs, labels).where("doc_id >= 600")
        )
        return fmean(row.content_score for row in scores.collect())

    assert (
        compute_mean_content_score(exchanges=2)
        < 0.2
        < 0.5
        < compute_mean_content_score(exchanges=0)
    )


def test_scores_match_held_out_labels(spark, larger_sample_dir):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    scored = CoTraining().score(docs, labels.where("doc_id % 3 != 0")).collect()
    assert len(scored) == docs.count()
    scored_by_id = {row.doc_id: row for row in scored}
    held_out = [
        label
        for label in read_rows(larger_sample_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    pairs = [(scored_by_id[label["doc_id"]], label["quality"]) for label in held_out]
    assert fmean(row.kept == quality for row, quality in pairs) >= 0.96
    assert fmean((row.score - quality) ** 2 for row, quality in pairs) < 0.03


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [
        ([(3, None), (None, 1), (4, 1), (4, 0), (5, 7), (0, 0)], 0.5, 0.5),
        ([(3, 1), (3, 1), (3, 0), (4, 1)], 0.6, 0.9),
    ],
)
def test_scores_edge_case_rows_with_invalid_or_single_class_labels(
    spark, labels, lowest, highest
):
    rows = [
        (i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 80_000)])
    ]
    rows += [(None, "no id", "a", "b"), rows[4]]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    scored = (
        CoTraining(exchanges=1)
        .score(docs, table(spark, LABELS_SCHEMA, labels))
        .collect()
    )
    texts = {row[0]: row[1] for row in rows}
    assert len(scored) == len(rows)
    for row in scored:
        assert row.kept == bool(split_words(texts[row.doc_id]))
        assert lowest <= row.score <= highest if row.kept else row.score == 0


def test_empty_input_returns_no_scores(spark):
    docs = table(spark, DOCS_SCHEMA, [])
    labels = table(spark, LABELS_SCHEMA, [(1, 1)])
    assert CoTraining(exchanges=1).score(docs, labels).count() == 0
