"""Tests for source mixing against reference water-filling and Sainte-Lague apportionment, on synthetic data."""

import random
from collections import Counter

import pytest

from snapmart.llm import queries
from snapmart.llm.mixing import (
    apportion_blocks,
    assign_cyclic_weights,
    mix_sources,
    with_word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import cramped

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * level > 3 * sizes[s]
        }
        targets |= capped or {
            source: weight * level for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_on_target(selection):
    sizes, sampled_words = Counter(), Counter()
    for row in selection:
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert {row.source: row.source_size for row in selection} == sizes
    assert {row.source: row.target for row in selection} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, rel=0.005, abs=1)


def test_apportions_blocks_by_highest_quotient_in_shard_order(any_spark):
    shares = {"a": 21.2, "b": 9.6, "c": 4.4, "d": 4.4, None: 0.4}
    block_counts, expected = Counter(), []
    for block in range(40):
        top_source = max(
            shares, key=lambda source: shares[source] / (2 * block_counts[source] + 1)
        )
        expected.append((top_source, block_counts[top_source], block // 7))
        block_counts[top_source] += 1
    source_rows = [(source, share, 99) for source, share in shares.items()]
    result = apportion_blocks(
        table(any_spark, "source string, votes double, most_blocks long", source_rows),
        7,
    )
    assert_same_rows(collect_rows(result.frame), expected)


def test_capped_skewed_and_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(11)
    rows = [
        (i, rng.choice("aaaaBé"), generate_prose(i, rng.randint(1, 300)))
        for i in range(150)
    ]
    rows += [(200 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (300, "tiny", "two words"),
        (301, "blank", " "),
        (None, "one", generate_prose(0, 40_000)),
    ]
    rows += rows[:1] * 20

    def collect_selection(session, rows):
        docs = with_word_count(
            with_conflicting_columns(table(session, DOCS_SCHEMA, rows))
        )
        selection_df = mix_sources(
            docs, assign_cyclic_weights(docs), shard_words=50_000
        ).selection()
        assert selection_df.columns == [*docs.columns, "source_size", "target", "taken"]
        return selection_df.collect()

    baseline = collect_selection(spark, rows)
    assert_on_target(baseline)
    assert len(baseline) == len(rows)
    assert_same_rows(baseline, collect_selection(cramped(spark), rows[::-1]))


def test_mixed_documents_fill_shard_quotas(spark):
    rows = [(i, "abc"[i % 3], generate_prose(i, 7)) for i in range(300)]
    weights = table(
        spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0), ("c", 0.0), ("absent", 5.0)]
    )
    mix = mix_sources(
        with_word_count(table(spark, DOCS_SCHEMA, rows)),
        weights,
        2_000,
        shard_words=400,
    )
    quotas = [
        (shard, *quota) for shard in range(5) for quota in (("a", 300), ("b", 100))
    ]
    assert_same_rows(collect_rows(mix.quotas()), quotas)
    words_by_source = Counter()
    words_by_shard = Counter()
    for doc in mix.sharded_documents().collect():
        original = rows[doc.doc_id][2]
        assert original.startswith(doc.text) and doc.is_cut == (doc.text != original)
        words_by_source[doc.source] += len(split_words(doc.text))
        words_by_shard[doc.shard] += len(split_words(doc.text))
    assert words_by_source == {"a": 1_500, "b": 500}
    assert dict(words_by_shard) == pytest.approx(dict.fromkeys(range(5), 400), abs=14)


def test_different_seeds_sample_different_documents(spark):
    docs = with_word_count(
        table(spark, DOCS_SCHEMA, [(i, "a", "word") for i in range(100)])
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    first_ids, second_ids = (
        {
            doc.doc_id
            for doc in mix_sources(docs, weights, 50, seed=seed).documents().collect()
        }
        for seed in (1, 2)
    )
    assert (
        len(first_ids) == len(second_ids) == 50
        and 10 < len(first_ids & second_ids) < 40
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = with_word_count(table(spark, DOCS_SCHEMA, rows))
    mix = mix_sources(docs, assign_cyclic_weights(docs))
    assert collect_rows(mix.selection().select("target", "taken")) == [(0.0, 0)] * len(
        rows
    )
    assert mix.documents().count() == 0


def test_source_mixing_job_meets_targets(spark, larger_sample_dir):
    selection = queries.source_mixing(spark, larger_sample_dir).collect()
    assert_on_target(selection)
    docs = read_rows(larger_sample_dir, "documents")
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert {row.doc_id: row.size for row in selection} == sizes
