"""Test the Jaccard join against a brute-force pairwise comparison on synthetic texts and edits."""

import random
from fractions import Fraction
from itertools import combinations

from snapmart.llm import cells, queries
from snapmart.llm.components import find_connected_components
from snapmart.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from snapmart.llm.statements import statement
from snapmart.session import TASK_ROWS_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    run_sql,
    get_shingles,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import create_session_with


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def cluster_by_brute_force(texts, shingle_size=5, threshold=Fraction(4, 5)):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]
    labels = smallest_reachable(range(len(texts)), edges)
    return [(doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in labels]


def test_near_threshold_clusters_match_brute_force_in_multi_tile_cells(any_spark):
    original = generate_prose("original", 200)
    boilerplate = generate_prose("passage", 90)
    edit_chain = [generate_prose("chain", 120)]
    for i in range(12):
        edit_chain.append(edited(edit_chain[-1], 2, i))
    texts = [
        *(edited(original, i % 7, i) for i in range(70)),
        *(f"{boilerplate} {generate_prose(i, 1 + i)}" for i in range(40)),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *(text and text.swapcase() for text in EDGE_CASE_TEXTS),
    ]
    random.Random(1).shuffle(texts)
    clusters_df = link_near_duplicates(documents(any_spark, texts), tile_shingles=1)
    assert_same_rows(collect_rows(clusters_df), cluster_by_brute_force(texts))


def test_texts_sharing_only_boilerplate_skip_cross_tile_comparison(spark, monkeypatch):
    texts = [
        f"{generate_prose('passage', 90)} {generate_prose(i, 14)}" for i in range(100)
    ]
    texts += [f"{texts[0]} ending", f"{texts[1]} ending"]
    captured_dfs = []
    original_deal_across = cells.deal_across
    monkeypatch.setattr(
        cells,
        "deal_across",
        lambda df: captured_dfs.append(df) or original_deal_across(df),
    )
    clusters_df = link_near_duplicates(documents(spark, texts), tile_shingles=1)
    assert_same_rows(collect_rows(clusters_df), cluster_by_brute_force(texts))
    assert {row.doc_id for row in captured_dfs[0].collect()} <= {0, 1, 100, 101}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    clusters_df = link_near_duplicates(
        documents(spark, texts), shingle_words=4, threshold=0.85
    )
    assert sorted(collect_rows(clusters_df)) == [(0, 20, 0), (1, 17, 0), (2, 16, 2)]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    long_text = generate_prose("long", 60_000)
    other_text = generate_prose("other", 40)
    half_overlap_text = long_text[: len(long_text) // 2] + generate_prose("end", 30_000)
    rows = [
        (7, long_text),
        (3, edited(long_text, 50, 0)),
        (5, half_overlap_text),
        (1, other_text),
        (1, other_text),
    ]
    rows += [(2, other_text), (None, other_text), (8, None), (9, None)]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")), rows[1:4] + rows[6:]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_ngram_jaccard_join_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(
        statement("near_duplicate_groups"), larger_sample_dir, "documents"
    )
    actual = collect_rows(queries.ngram_jaccard_join(spark, larger_sample_dir))
    assert_same_rows(actual, collect_rows(expected))


def test_connected_components_of_path_and_star_graphs_exceeding_task_row_limit(spark):
    path = random.Random(2).sample(range(-50, 100), 150)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (400, 400),
    ]
    session = create_session_with(spark, {TASK_ROWS_KEY: 20})
    labels = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = collect_rows(
        find_connected_components(table(session, "a long, b long", edges * 2)).frame
    )
    assert_same_rows(
        actual, [(node, root) for node, root in labels.items() if node != root]
    )
