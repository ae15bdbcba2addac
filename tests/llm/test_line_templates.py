"""Tests for line deduplication against a pure-Python reference. All lines and names are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from snapmart.llm import queries
from snapmart.llm.line_templates import TemplateTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

NAMES = "Ansa Brel Cato Dorn Eska Fenn Gale Hult".split()


def extract_fields(line, tree):
    """Return a (leaf, position, token) tuple for each token in the line."""
    tokens = split_words(line)
    is_variable = [bool(re.search("[0-9@]|://", token)) for token in tokens]
    if 2 * sum(is_variable) <= len(tokens):
        tokens = [
            None if masked else token for token, masked in zip(tokens, is_variable)
        ]
    leaf = len(tokens), *tokens[: tree.depth]
    return [(leaf, position, token) for position, token in enumerate(tokens)]


def find_templates(lines, tree):
    """Map each line to its recurring template, omitting lines that have none."""
    templates, lines = {}, [
        (doc_id, line, extract_fields(line, tree)) for doc_id, line in lines
    ]
    while lines:
        docs_by_field, docs_by_template, candidates = (
            defaultdict(set),
            defaultdict(set),
            {},
        )
        for doc_id, _, fields in lines:
            for field in fields:
                docs_by_field[field].add(doc_id)
        for doc_id, line, fields in lines:
            min_shared = math.ceil(tree.similarity * len(fields))
            num_constants = min(len(fields), max(tree.min_constants, min_shared))
            template = tuple(
                sorted(fields, key=lambda field: -len(docs_by_field[field]))[
                    :num_constants
                ]
            )
            if template and len(docs_by_field[template[-1]]) >= tree.min_documents:
                candidates[line] = template
                docs_by_template[template].add(doc_id)
        recurring = [
            template
            for template, ids in docs_by_template.items()
            if len(ids) >= tree.min_documents
        ]
        recurring.sort(key=lambda template: [position for _, position, _ in template])
        for line, candidate in candidates.items():
            if matches := list(
                filter(set(extract_fields(line, tree)).issuperset, recurring)
            ):
                templates[line] = candidate if candidate in matches else matches[0]
        leaves = {template[0][0] for template in recurring}
        unmatched = {
            line for line, candidate in candidates.items() if candidate[0][0] in leaves
        } - templates.keys()
        lines = [entry for entry in lines if entry[1] in unmatched]
    return templates


def reference_remove_templates(rows, tree=TemplateTree(), keep_first=True):
    lines = [
        (doc_id, line) for doc_id, text in rows for line in (text or "").split("\n")
    ]
    templates = find_templates(lines, tree)
    docs_by_template = defaultdict(set)
    docs_by_words = defaultdict(set)
    for doc_id, line in lines:
        docs_by_words[tuple(split_words(line))].add(doc_id)
        docs_by_template[templates.get(line, ())].add(doc_id)
    docs_by_template[()] = docs_by_words[()] = set()

    def should_keep(doc_id, line):
        doc_ids = docs_by_template[templates.get(line, ())]
        if len(doc_ids) < tree.min_documents:
            doc_ids = docs_by_words[tuple(split_words(line))]
            if len(doc_ids) < tree.min_copies:
                return True
        return keep_first and doc_id == min(doc_ids)

    for doc_id, text in rows:
        retained_lines = [
            line for line in (text or "").split("\n") if should_keep(doc_id, line)
        ]
        yield doc_id, text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)


def name(no):
    """Return a unique word for the number, avoiding digits so it is not masked as a wildcard."""
    return "N" + "".join(chr(ord("a") + int(digit)) for digit in str(no))


def make_bylines(count):
    rng = random.Random(0)
    pairs = (
        (name(rng.randrange(1_000)), name(rng.randrange(200))) for _ in range(count)
    )
    return [
        f"Posted by {author} in the {topic} section of this site"
        for author, topic in pairs
    ]


def page(no):
    return "\n".join(
        [
            f"Posted by {NAMES[no]} in the {NAMES[-no].lower()} section on {no + 1}.05.2026",
            generate_prose(no, 30),
            "",
            f"Write to {NAMES[no]}@mail.test",
            f"{no} {no + 1} {no + 2}",
        ]
    )


def test_masks_variable_fields_and_preserves_prose(spark):
    docs = documents(spark, map(page, range(8)))
    templates = TemplateTree().recurring_templates(docs).drop("example")
    assert sorted(collect_rows(templates)) == [
        ("Posted by <*> in the <*> section on <*>", 8),
        ("Write to <*>", 8),
    ]
    assert sorted(collect_rows(TemplateTree().drop_recurring_lines(docs))) == [
        (0, page(0), 0),
        *(
            (i, f"{generate_prose(i, 30)}\n\n{i} {i + 1} {i + 2}", 2)
            for i in range(1, 8)
        ),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_reference_on_dense_leaves_and_edge_cases(any_spark, keep_first):
    rng = random.Random(3)

    def generate_line():
        weights = [30, 8, 5, *[1] * len(NAMES)]
        return " ".join(
            rng.choices(["a", "b", "7", *NAMES], weights, k=rng.randrange(9))
        )

    texts = [
        "\n".join(generate_line() for _ in range(6)) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 4
    tree = TemplateTree(min_constants=3, min_documents=4)
    result = tree.drop_recurring_lines(documents(any_spark, texts), keep_first)
    assert_same_rows(
        collect_rows(result),
        reference_remove_templates(list(enumerate(texts)), tree, keep_first),
    )


def test_ignores_repeats_within_a_document_and_preserves_extra_columns(spark):
    long_text = "\n".join(
        [generate_prose("long", 50_000), *["All rights reserved"] * 3_000]
    )
    rows = [(1, "Only here\nOnly here")] * 6 + [
        (i, "All rights reserved") for i in range(2, 6)
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", [*rows, (None, long_text)])
    )
    result = TemplateTree().drop_recurring_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped_lines"]
    assert_same_rows(
        collect_rows(result.select("doc_id", "text")),
        [*rows[:7], (3, ""), (4, ""), (5, ""), (None, generate_prose("long", 50_000))],
    )


def test_deduplicates_identical_lines_in_two_or_more_documents(spark):
    long_line = " ".join(split_words(generate_prose("long", 60)))
    short_line = "Read on"
    dated_line = "Open since 1999"
    texts = [
        f"{long_line}\n{short_line}\n{dated_line}",
        long_line,
        *[short_line] * 2,
        *[dated_line] * 2,
        "Open since 2004",
    ]
    docs = documents(spark, texts)
    assert sorted(collect_rows(TemplateTree().drop_recurring_lines(docs))) == [
        (0, texts[0], 0),
        *((i, "", 1) for i in range(1, 6)),
        (6, texts[6], 0),
    ]
    assert_same_rows(
        collect_rows(TemplateTree().recurring_templates(docs)),
        [
            (long_line, 2, long_line),
            (short_line, 3, short_line),
            (dated_line, 3, dated_line),
        ],
    )


@pytest.mark.parametrize("length", [62, 300])
def test_detects_long_template_with_scattered_variable_words(spark, length):
    fixed_words = split_words(generate_prose("notice", length))
    variable_positions = range(5, length, 12)

    def make_notice(word):
        return " ".join(
            word if i in variable_positions else fixed_words[i] for i in range(length)
        )

    docs = documents(spark, [make_notice(name(i)) for i in range(1_000)])
    non_empty_df = TemplateTree().drop_recurring_lines(docs).where("text != ''")
    assert collect_rows(non_empty_df) == [(0, make_notice(name(0)), 0)]
    templates = TemplateTree().recurring_templates(docs)
    assert collect_rows(templates) == [
        (make_notice("<*>"), 1_000, make_notice(name(0)))
    ]


@pytest.mark.parametrize("count", [100, 2_000, 20_000])
def test_detects_template_when_variable_values_also_recur(spark, count):
    texts = make_bylines(count)
    docs = documents(spark, texts)
    non_empty_df = TemplateTree().drop_recurring_lines(docs).where("text != ''")
    assert collect_rows(non_empty_df) == [(0, texts[0], 0)]
    assert collect_rows(TemplateTree().recurring_templates(docs)) == [
        ("Posted by <*> in the <*> section of this site", count, texts[0])
    ]


def test_detects_rare_templates_sharing_a_leaf_with_a_frequent_template(spark):
    seen_authors = range(6)
    mostly_new_authors = [0, *range(2_000, 2_005)]
    texts = [
        f"Posted by {name(i)} and filed away for all to read" for i in seen_authors
    ]
    texts += [
        f"Posted by {name(i)} who writes here on most working days"
        for i in mostly_new_authors
    ]
    result = TemplateTree().drop_recurring_lines(
        documents(spark, texts + make_bylines(20_000))
    )
    assert sorted(collect_rows(result.where("text != ''").select("doc_id"))) == [
        (0,),
        (6,),
        (12,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().drop_recurring_lines(documents(spark, [])).count() == 0


def test_line_dedup_job_matches_reference(spark, larger_sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(larger_sample_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(queries.line_dedup(spark, larger_sample_dir)),
        reference_remove_templates(rows),
    )
