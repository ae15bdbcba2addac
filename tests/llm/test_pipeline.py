"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, directory, texts):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 3], len(text or ""))
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)).write.parquet(
        str(directory / "documents.parquet")
    )
    return str(directory)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    clean_texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(30)}
    texts = [
        (doc_id, f"{text}\nPage {doc_id} of the same archive")
        for doc_id, text in clean_texts.items()
    ]
    texts += [(40, clean_texts[5]), (41, edited(clean_texts[6], 1, 0)), texts[7]]
    # Without line breaks, this near-duplicate shares no lines, so only the similarity join catches it.
    texts += [(42, edited(clean_texts[8], 1, 0).replace("\n", " "))]
    texts += enumerate(
        [*EDGE_CASE_TEXTS, clean_texts[1].replace(" ", "$$$ "), "again " * 500], 50
    )
    input_dir = write_corpus(spark, tmp_path, texts)
    output_dir = str(tmp_path / "output")

    def fail_stage(*_):
        raise OSError("stopped by the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    completed_stages = [(name, fail_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    segments = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in stages[:-1]
    ]
    assert all(
        df.dtypes == table(spark, DOCS_SCHEMA, []).dtypes for df in stage_outputs
    )
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_outputs)
    assert sorted(doc.doc_id for doc in filtered) == sorted(
        [*clean_texts, 7, 40, 41, 42]
    )
    assert [doc.doc_id for doc in line_deduped if "archive" in doc.text] == [0]
    assert [doc.text for doc in line_deduped if doc.doc_id == 42] == [dict(texts)[42]]
    (edited_line,) = set(dict(texts)[41].split("\n")) - set(clean_texts[6].split("\n"))
    assert sorted(doc[:2] for doc in doc_deduped) == [
        texts[0],
        *list(clean_texts.items())[1:],
        (41, edited_line),
    ]
    assert all(doc.n_chars == len(doc.text) for doc in [*line_deduped, *mixed])

    words_by_source = Counter(
        doc.source for doc in mixed for _ in split_words(doc.text)
    )
    assert words_by_source == {"a": 609, "b": 1_218, None: 1_826}
    assert words_by_source.total() == 3_606 + len(split_words(edited_line))
    packed_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert packed_counts == Counter(doc.doc_id for doc in mixed)


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, enumerate(EDGE_CASE_TEXTS))
    assert corpus_pipeline.run(spark, input_dir).count() == 0
