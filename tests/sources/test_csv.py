"""Tests for reading and writing CSV files. Records are synthetic, some deliberately malformed."""

import gzip
import random
from pathlib import Path

import pytest

from snapmart import schemas
from snapmart.errors import IncompleteDataError, MissingInputError
from snapmart.jobs.loading import load_bad_records, load_raw_csv, load_reconciliation
from snapmart.session import TASK_ROWS_KEY
from snapmart.sources.csv_export import read_csv, write_csv
from snapmart.sources.csv_files import as_records, read_lines
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import cramped, get_physical_plan, create_session_with
from tests.support.tables import (
    CSV_HEADER,
    make_csv_record,
    employee,
    frame,
    write_csv_files,
)


def read_ordered_record_texts(spark, path):
    with as_records(read_lines(spark, path)) as records_df:
        return [
            row.record_text
            for row in records_df.orderBy("file_name", "record_no").collect()
        ]


@pytest.fixture(scope="module")
def tricky_employees():
    rng = random.Random(2)
    text_columns = [
        column.name for column in schemas.LANDING if column.dataType == schemas.TEXT
    ]

    def generate_text():
        fragments = rng.choices(
            ['"', ",", "\n", "\r", "\\", " ", "a", *EDGE_CASE_TEXTS], k=3
        )
        return rng.choice([None, fragments[0], "".join(fragments)])

    return [
        employee(**{column: generate_text() for column in text_columns})
        for _ in range(1_500)
    ]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, newline):
    session = cramped(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    records = [
        make_csv_record(f"E{i}", job_title='"' + 'a ""b""\r\n\n' * i + '"')
        for i in range(30)
    ]
    input_dir = write_csv_files(
        tmp_path, {"a.csv": records, "b.csv": records[:2]}, newline
    )

    assert read_lines(session, input_dir).select("split_start").distinct().count() > 10
    assert read_ordered_record_texts(session, input_dir) == [
        CSV_HEADER,
        *records,
        CSV_HEADER,
        *records[:2],
    ]


def test_reads_gzip_file_without_trailing_newline(spark, tmp_path):
    file = tmp_path / "staff.csv.gz"
    file.write_bytes(gzip.compress(f"{CSV_HEADER}\n{make_csv_record()}".encode()))
    assert read_ordered_record_texts(spark, str(file)) == [
        CSV_HEADER,
        make_csv_record(),
    ]


def test_stray_quote_rejects_only_affected_file(spark, tmp_path):
    malformed = make_csv_record(full_name='5" disk')
    valid = make_csv_record()
    files = {
        "one.csv": [malformed, valid],
        "two.csv": [malformed, malformed],
        "none.csv": [valid],
    }
    reconciliation_rows = load_reconciliation(
        spark, write_csv_files(tmp_path, files)
    ).collect()
    assert {Path(row.file_name).name: row.status for row in reconciliation_rows} == {
        "one.csv": "REFUSED",
        "two.csv": "REFUSED",
        "none.csv": "LOADED",
    }


def test_valid_records_between_stray_quotes_are_not_flagged(spark, tmp_path):
    unclosed_record = make_csv_record(full_name='"never closed')
    input_dir = write_csv_files(
        tmp_path,
        {"a+b 100%.csv": [unclosed_record, *[make_csv_record()] * 5, unclosed_record]},
    )
    bad_records = load_bad_records(spark, input_dir).collect()
    assert sorted(row.record_no for row in bad_records) == [1, 7]
    assert {(Path(row.file_name).name, row.record_text) for row in bad_records} == {
        ("a+b 100%.csv", unclosed_record)
    }


@pytest.mark.parametrize(
    ("first_records", "sent", "bad"),
    [
        (['Employee "ID,rest'], 3, 0),
        (['"Employee ID,rest'], 3, 0),
        (['"Employee\nID",rest'], 3, 0),
        ([CSV_HEADER, make_csv_record(full_name='5" disk')], 4, 1),
        ([CSV_HEADER, make_csv_record(full_name='"never closed')], 4, 1),
        ([CSV_HEADER, make_csv_record(full_name='never opened"')], 4, 1),
    ],
)
def test_stray_quote_does_not_shift_later_record_boundaries(
    spark, tmp_path, first_records, sent, bad
):
    multiline_records = [
        make_csv_record(job_title=title) for title in ('"a\nb"', '"\nb"', '"a\n"')
    ]
    (tmp_path / "staff.csv").write_text("\n".join([*first_records, *multiline_records]))
    reconciliation = load_reconciliation(spark, str(tmp_path)).first()
    assert (reconciliation.source_records, reconciliation.bad_records) == (sent, bad)


def test_reads_record_spanning_over_a_million_lines(spark, tmp_path):
    title = "\n" * 1_000_100
    input_dir = write_csv_files(
        tmp_path, {"staff.csv": [make_csv_record(job_title=f'"{title}"')]}
    )
    assert [
        row.job_title == title for row in load_raw_csv(spark, input_dir).collect()
    ] == [True]


def test_single_line_records_are_not_shuffled_with_broadcast_disabled(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, {"staff.csv": [make_csv_record(), make_csv_record(city='"a\nb"')]}
    )
    with as_records(read_lines(cramped(spark), input_dir)) as records_df:
        assert ") Exchange" not in get_physical_plan(records_df)


@pytest.mark.parametrize("pattern", ["", "*.csv", "_hidden.csv"])
def test_hidden_data_file_raises_error_with_file_name(spark, tmp_path, pattern):
    file_names = ["seen.csv", "_hidden.csv", "_SUCCESS"]
    write_csv_files(tmp_path, dict.fromkeys(file_names, [make_csv_record()]))
    with pytest.raises(IncompleteDataError, match=r"Rename: \S*/_hidden.csv$"):
        load_raw_csv(spark, str(tmp_path / pattern))


def test_non_utf8_input_is_reported_as_bad_record(spark, tmp_path):
    file = tmp_path / "staff.csv"
    file.write_bytes(
        f"{CSV_HEADER}\n{make_csv_record(city='Brüme')}\n".encode("latin-1")
    )
    bad_records_df = load_bad_records(spark, str(file)).select("reason", "record_text")
    assert collect_rows(bad_records_df) == [
        ("encoding", make_csv_record(city="Br\ufffdme"))
    ]


def test_missing_input_raises_error(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.csv", tmp_path / "*.csv"):
        with pytest.raises(MissingInputError):
            load_raw_csv(spark, str(path))


def test_export_round_trips_edge_case_text(spark, tmp_path, tricky_employees):
    df = frame(spark, "employees_raw", tricky_employees)
    export_dir = str(tmp_path / "export")
    write_csv(df, export_dir)
    assert_same_rows(
        collect_rows(read_csv(spark, [export_dir], schemas.LANDING)), collect_rows(df)
    )
    assert_same_rows(collect_rows(load_raw_csv(spark, export_dir)), collect_rows(df))


@pytest.mark.parametrize(
    ("settings", "files"),
    [
        ({}, 4),
        ({"spark.sql.files.maxRecordsPerFile": 250}, 6),
        ({"spark.sql.files.maxRecordsPerFile": 0}, 1),
    ],
)
def test_export_splits_files_on_record_boundaries(
    spark, tmp_path, tricky_employees, settings, files
):
    session = create_session_with(spark, {TASK_ROWS_KEY: 400, **settings})
    df = frame(session, "employees_raw", tricky_employees)
    export_dir = str(tmp_path / "export")
    write_csv(df.coalesce(1), export_dir)
    exported_df = read_csv(session, [export_dir], schemas.LANDING)
    assert len(exported_df.inputFiles()) == files
    assert_same_rows(collect_rows(exported_df), collect_rows(df))
    assert_same_rows(collect_rows(load_raw_csv(session, export_dir)), collect_rows(df))
