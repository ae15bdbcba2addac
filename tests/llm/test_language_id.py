"""Tests for language identification on held-out texts, using synthetic alphabet-based languages."""

import zlib

from pyspark.sql import functions as F

from snapmart.llm import queries
from snapmart.llm.language_id import fit_language_model
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_rows,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"north": "aeikmnst", "south": "aeoulmnr", "east": "аеиклмно"}


def predict_languages(model, docs):
    return [row.lang_pred for row in sorted(model.identify(docs).collect())]


def test_low_resource_language_is_not_penalized(any_spark):
    doc_counts = {"north": 200, "south": 3, "east": 20}
    rows = [
        (lang, generate_prose(i, 80, ALPHABETS[lang]))
        for lang, count in doc_counts.items()
        for i in range(count)
    ]
    rows += [
        (None, "unlabelled"),
        ("digits", "123"),
        ("nothing", None),
        *rows[:1] * 100,
    ]
    model = fit_language_model(
        table(any_spark, LABELLED_SCHEMA, rows), documents_per_language=50
    )
    assert list(model.automata) == ["east", "north", "south"]

    held_out = [
        (lang, generate_prose(f"new {i}", 25, ALPHABETS[lang]))
        for lang in ALPHABETS
        for i in range(20)
    ]
    docs = documents(any_spark, (text.upper() for _, text in held_out))
    assert predict_languages(model, docs) == [lang for lang, _ in held_out]


def test_handles_long_texts_edge_cases_and_extra_columns(spark):
    rows = [
        (lang, generate_prose(lang, 3_000, letters))
        for lang, letters in ALPHABETS.items()
    ]
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    mostly_south = f"{generate_prose(1, 20_000, ALPHABETS['north'])} {generate_prose(2, 60_000, ALPHABETS['south'])}"
    docs = with_conflicting_columns(
        documents(spark, [mostly_south, "ил", None, "", "12 + 3 🙂\n"])
    )
    assert predict_languages(model, docs) == ["south", "east", "und", "und", "und"]
    assert model.identify(docs).columns == [*docs.columns, "lang_pred", "score"]
    assert model.identify(docs.where(F.lit(False))).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = documents(spark, ["same text"])
    tied_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert tied_model.identify(docs).first()[2:] == ("a", 0.5)
    assert fit_language_model(table(spark, LABELLED_SCHEMA, [])).identify(docs).first()[
        2:
    ] == ("und", 0.0)


def test_language_id_job_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(larger_sample_dir, "documents")
    }
    rows = queries.language_id(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
