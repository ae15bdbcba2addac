"""Tests for the individual cleaning rules and the clean layer's guarantees."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.errors import ValidationError
from snapmart.jobs.cleaning import (
    clean_employees,
    correction_audit_log,
    export_clean_csv,
)
from snapmart.jobs.quality import check_clean_layer, data_quality_report
from snapmart.plans import cleaning
from snapmart.session import TASK_ROWS_KEY
from snapmart.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_statement, collect_rows
from tests.support.sessions import create_session_with
from tests.support.tables import employee, frame, write_tables

CASES = [
    employee("low", salary=10, performance_rating="Good"),
    employee("high", salary=20, performance_rating="Excellent"),
    employee("negative pay", salary=-5, performance_rating=None),
    employee("rich", salary=1000, department=None, performance_rating="Satisfactory"),
    employee("richer", salary=2000, department=None, performance_rating="Satisfactory"),
    employee("no department", salary=0, department=None, performance_rating=None),
    employee("alone", salary=0, department="Tiny", performance_rating=None),
    employee("too young", salary=None, department="Other", experience_years=-3, age=21),
    employee("no salary", salary=None, department="Other"),
    employee("in 18 days", salary=None, department="Other", hire_date="2027-01-18"),
    employee("in 19 days", salary=None, department="Other", hire_date="2027-01-19"),
    employee("no such day", salary=None, department="Other", hire_date="2021-02-29"),
    *[employee(None, salary=None, department="Other", hire_date=None)] * 2,
    *[employee("thrice", salary=None, department="Other")] * 3,
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = cleaning.clean(frame(spark, "employees_raw", CASES)).collect()
    return {row.employee_id: row for row in rows}


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", employees_raw=CASES)


def test_group_median_uses_only_valid_salaries(cleaned):
    assert cleaned["negative pay"].salary == 15


def test_falls_back_to_global_median_without_group_median(cleaned):
    assert cleaned["alone"].salary == cleaned["no department"].salary == 510


def test_rating_mode_breaks_ties_alphabetically(cleaned):
    assert cleaned["negative pay"].performance_rating == "Excellent"


@pytest.mark.parametrize("case", ["alone", "no department"])
def test_rating_without_mode_stays_null_and_is_flagged(cleaned, case):
    assert (cleaned[case].performance_rating, cleaned[case].was_rating_imputed) == (
        None,
        True,
    )


def test_age_rule_uses_corrected_experience(cleaned):
    row = cleaned["too young"]
    assert (row.experience_years, row.age, row.was_age_corrected) == (0, 22, True)


def test_null_propagates_to_was_corrected_unless_another_flag_is_set(cleaned):
    assert cleaned["no salary"].was_corrected is None
    assert cleaned["too young"].was_corrected is True
    assert cleaned["too young"].correction_count is None


def test_future_hire_has_negative_tenure_unless_rounded_to_zero(cleaned):
    assert cleaned["in 18 days"].tenure_years == 0
    assert cleaned["in 19 days"].tenure_years == Decimal("-0.1")


def test_published_table_has_single_timestamp_and_report(spark, source, root):
    clean_df = clean_employees(spark, source, root, as_of=date(2021, 3, 15))
    assert clean_df.where("employee_id = 'low'").first().tenure_years == 1

    release = Warehouse(spark, root).current()
    assert release.read("employees_clean").select("cleaned_at").distinct().count() == 1
    assert release.reports["clean"] == {
        "as_of": "2021-03-15",
        "rows": len(CASES),
        "corrected_rows": 4,
        "rows_without_id": 2,
        "repeated_ids": 1,
        "rows_with_repeated_id": 3,
        "unreadable_hire_dates": 1,
    }
    assert collect_rows(release.read("repeated_ids")) == [("thrice", 3)]
    checks_df = check_clean_layer(spark, source, as_of=date(2021, 3, 15)).select(
        "check_name", "cnt"
    )
    assert release.reports["clean_checks"]["counts"] == dict(collect_rows(checks_df))


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (lambda df: df.withColumn("salary", F.lit(0.0)), "Negative salaries"),
        (lambda df: df.withColumn("age", F.lit(21)), "Age/Exp violations"),
        (
            lambda df: df.withColumn("experience_years", F.lit(-1)),
            "Negative experience",
        ),
        (lambda df: df.distinct(), "do not reconcile"),
    ],
)
def test_invalid_output_is_not_published(
    spark, source, root, monkeypatch, fault, message
):
    original_clean = cleaning.clean
    monkeypatch.setattr(cleaning, "clean", lambda *args: fault(original_clean(*args)))
    with pytest.raises(ValidationError, match=message):
        clean_employees(spark, source, root)
    assert Warehouse(spark, root).current().number == 0


def test_checks_run_against_stored_table(spark, source, root):
    raw_df = frame(spark, "employees_raw", [employee()])
    invalid_columns = {
        "salary": F.lit(0.0),
        "experience_years": F.lit(-1),
        "hire_year": F.lit(1999),
    }
    with Warehouse(spark, root).draft() as draft:
        draft.write("employees_raw", raw_df)
        draft.write(
            "employees_clean", cleaning.clean(raw_df).withColumns(invalid_columns)
        )
    counts = {
        row.check_name: row.cnt for row in check_clean_layer(spark, root).collect()
    }
    assert counts["Negative salaries"] == counts["Negative experience"] == 1
    assert (counts["invalid_hire_year"], counts["Salary < 0"]) == (1, 0)


def test_export_overwrites_previous_export(spark, source, root):
    export_clean_csv(spark, source, root)
    assert export_clean_csv(spark, source, root).count() == len(CASES)
    release = Warehouse(spark, root).current()
    assert release.folders("employees_clean_csv") == [
        release.reports["export"]["folder"]
    ]


@pytest.mark.parametrize("employees", [120, 1_230])
def test_partition_size_stays_bounded_as_export_grows(spark, tmp_path, employees):
    session = create_session_with(
        spark, {TASK_ROWS_KEY: 50, "spark.sql.files.maxPartitionBytes": "1m"}
    )
    rows = [employee(f"E{i}", job_title='two\n"lines"') for i in range(employees)]
    source = write_tables(tmp_path, employees_raw=rows)
    exported_df = export_clean_csv(session, source)
    partition_counts = exported_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) == 50
    assert_matches_statement(exported_df, "export_clean_csv", source)


def test_issue_counts_match_flags_and_audit_log(spark, sample_dir):
    issue_counts = {
        row.issue: row.records
        for row in data_quality_report(spark, sample_dir).collect()
    }
    num_corrected = clean_employees(spark, sample_dir).where("was_corrected").count()
    assert issue_counts.pop("any_issue") == num_corrected
    assert sum(issue_counts.values()) == correction_audit_log(spark, sample_dir).count()
