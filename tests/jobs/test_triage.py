"""Tests for the reports of data quality issues to fix at the source. All issues are synthetic."""

from datetime import date

from snapmart.plans import triage
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_csv_record, employee, export_records, frame


def test_distinguishes_duplicates_from_conflicts_with_null_safe_comparison(spark):
    rows = [
        *[employee("copied", city=None)] * 3,
        *(employee("shared"), employee("shared", age=None, salary=1)),
        *(employee("alone"), employee(None), employee(None)),
    ]
    assert_same_rows(
        collect_rows(triage.find_id_conflicts(frame(spark, "employees_raw", rows))),
        [("copied", 3, 1, None), ("shared", 2, 2, "salary,age")],
    )


def test_label_variants_map_to_most_frequent_spelling(spark):
    work_modes = ["On-site", "On-site", "ONSITE", "on site ", "Remote", "", " ", None]
    raw_df = frame(
        spark, "employees_raw", [employee(work_mode=mode) for mode in work_modes]
    )
    assert_same_rows(
        collect_rows(triage.find_label_variants(raw_df)),
        [("work_mode", variant, 1, "On-site", 2) for variant in ("ONSITE", "on site ")],
    )


def test_suggests_date_only_when_unambiguous(any_spark):
    hire_date = date(2018, 11, 27)
    inputs_by_result = {
        ("other_form", hire_date): (
            *(
                " 2018-11-27",
                "2018-11-27\n",
                "2018-11-27T23:30:00Z",
                "2018-11-27 9:00",
                "20181127",
            ),
            *("2018/11/27", "27/11/2018", "11/27/2018", "27.11.2018"),
            *("27-NOV-2018", "27 November 2018", "Nov 27, 2018"),
        ),
        ("other_form", date(2018, 3, 3)): ("2018-3-3", "03/03/2018"),
        ("ambiguous", None): ("03/05/2018",),
        ("no_such_day", None): ("2021-02-29", "0000-00-00", "0000-01-01", "31/31/2018"),
        ("blank", None): ("", " \t"),
        ("no_date", None): ("unknown", "2018", "9" * 5_000),
    }
    expected = [
        (text, 2, *result)
        for result, inputs in inputs_by_result.items()
        for text in inputs
    ]
    date_strings = [None, "2018-11-27", *(text for text, *_ in expected)] * 2
    raw_df = frame(
        any_spark, "employees_raw", [employee(hire_date=text) for text in date_strings]
    )
    assert_same_rows(collect_rows(triage.unreadable_dates(raw_df)), expected)


def test_duplicate_files_require_same_multiset_of_records(spark):
    record1 = make_csv_record("E1")
    record2 = make_csv_record("E2")
    files = {
        **{
            "a": [record1, record1, record2],
            "b": [record2, record1, record1],
            "c": [record1, record2, record1],
        },
        **{"other": [record1, record2, record2], "empty": [], "empty too": []},
    }
    duplicates_df = triage.find_duplicate_files(
        frame(spark, "export_records", export_records(files))
    )
    assert_same_rows(collect_rows(duplicates_df), [("b", "a", 3), ("c", "a", 3)])
