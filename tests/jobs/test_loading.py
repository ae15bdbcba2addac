"""Tests for loading exports and building all layers from them. Malformed records are synthetic."""

from decimal import Decimal

import pytest

from snapmart import schemas
from snapmart.errors import IncompleteDataError, ValidationError
from snapmart.jobs.full_run import run_warehouse
from snapmart.jobs.loading import load_raw_csv
from snapmart.layers import clean
from snapmart.plans import ingest
from snapmart.sources.warehouse import Warehouse
from tests.support.awkward import BAD_RECORDS, GOOD_RECORDS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_csv_record, export_records, frame, write_tables


def export(output_dir, **files):
    return write_tables(output_dir, export_records=export_records(files))


def test_bad_records_report_first_rejection_reason(spark):
    records = [*GOOD_RECORDS, *(text for text, _, _ in BAD_RECORDS)]
    bad_records_df = ingest.bad_records(
        frame(spark, "export_records", export_records({"a.csv": records}))
    )
    assert_same_rows(
        collect_rows(bad_records_df.select("record_text", "reason", "bad_column")),
        BAD_RECORDS,
    )


def test_load_casts_numeric_fields_and_preserves_text(spark, tmp_path):
    loaded_rows = load_raw_csv(spark, export(tmp_path, good=GOOD_RECORDS)).collect()
    rows_by_id = {row.employee_id: row for row in loaded_rows}
    assert (rows_by_id["G1"].full_name, rows_by_id["G1"].job_title) == (
        'Verrin, "Ansa"',
        "two\nlines",
    )
    assert (rows_by_id["G2"].full_name, rows_by_id["G2"].job_title) == ("", None)
    assert rows_by_id["G2"].city == " back\\slash "
    assert (rows_by_id["G3"].experience_years, rows_by_id["G3"].age) == (7, 40)
    salaries = [
        rows_by_id[employee_id].salary for employee_id in ("G4", "G5", "G6", "G7")
    ]
    assert salaries == [*map(Decimal, ["1.01", "-1.01", "99999999.99", "12.50"])]
    assert set(rows_by_id[None]) == {None}


def test_load_overwrites_previous_load_and_reports_rejected_files(
    spark, tmp_path, root
):
    load_raw_csv(spark, export(tmp_path / "old", good=[make_csv_record("E0")]), root)
    source = export(
        tmp_path / "new",
        good=[make_csv_record("E1")] * 2,
        bad=[make_csv_record("E2"), ""],
    )
    assert [row.employee_id for row in load_raw_csv(spark, source, root).collect()] == [
        "E1",
        "E1",
    ]

    release = Warehouse(spark, root).current()
    report = release.reports["load"]
    assert (report["files"], report["refused_files"]) == (2, 1)
    assert (report["source_records"], report["loaded_rows"]) == (4, 2)
    assert collect_rows(release.read("bad_records")) == [
        ("bad", 2, "field_count", None, "")
    ]
    assert release.tables["employees_raw"].comment == schemas.LANDING_COMMENT
    assert release.schema("employees_raw") == schemas.TRACED_LANDING


def test_all_rejected_files_are_traceable_from_load_report(spark, tmp_path, root):
    file_names = [f"file {i:03}" for i in range(150)]
    load_raw_csv(
        spark,
        export(tmp_path, good=[make_csv_record()], **dict.fromkeys(file_names, [""])),
        root,
    )
    report = Warehouse(spark, root).current().reports["load"]
    rejected_df = spark.read.parquet(report["verdicts_folder"]).where(
        "status = 'REFUSED'"
    )
    assert sorted(row.file_name for row in rejected_df.collect()) == file_names
    assert report["refused_files"] == len(file_names)


def test_row_count_mismatch_fails_load_and_preserves_previous_table(
    spark, tmp_path, root, monkeypatch
):
    load_raw_csv(spark, export(tmp_path / "old", a=[make_csv_record("E0")]), root)
    original_landing_rows = ingest.landing_rows
    monkeypatch.setattr(
        ingest, "landing_rows", lambda *args: original_landing_rows(*args).limit(1)
    )
    with pytest.raises(ValidationError, match="admitted_records = 2, loaded_rows = 1"):
        load_raw_csv(
            spark,
            export(tmp_path / "new", a=[make_csv_record("E1"), make_csv_record("E2")]),
            root,
        )
    assert (
        Warehouse(spark, root).current().read("employees_raw").first().employee_id
        == "E0"
    )


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("E2", "a, record 2: field_count"),
        (make_csv_record("E2", city=""), r"E2 \(location\)"),
    ],
)
def test_strict_mode_fails_instead_of_quarantining_records(
    spark, tmp_path, root, record, message
):
    with pytest.raises(IncompleteDataError, match=message):
        run_warehouse(
            spark,
            export(tmp_path, a=[make_csv_record("E1"), record]),
            root,
            strict=True,
        )
    assert Warehouse(spark, root).current().number == 0
