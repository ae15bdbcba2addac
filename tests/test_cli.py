import json

import pytest

from snapmart.cli import discover_jobs, main
from tests.support.tables import (
    DIMENSIONS,
    make_csv_record,
    employee,
    make_fact,
    write_csv_files,
    write_tables,
)


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_builds_and_queries_warehouse_end_to_end(spark, tmp_path, root, capsys):
    records = [make_csv_record("E1"), make_csv_record("E2", salary="-1")]
    export_dir = write_csv_files(tmp_path / "export", {"staff.csv": records})
    assert main(["run", "load_raw_csv", export_dir, "--warehouse", root]) == 0
    assert main(["init", root]) == 0
    assert (
        main(
            [
                "run",
                "clean_employees",
                root,
                "--warehouse",
                root,
                "--as-of",
                "2022-03-15",
            ]
        )
        == 0
    )
    assert main(["run", "build_star_schema", root, "--warehouse", root]) == 0

    output_dir = str(tmp_path / "answer")
    query = (
        "SELECT sum(salary) AS payroll, max(tenure_years) AS tenure FROM fact_employee"
    )
    assert main(["sql", root, query, "--output", output_dir]) == 0
    assert tuple(spark.read.parquet(output_dir).first()) == (100_000, 2)

    capsys.readouterr()
    assert main(["status", root]) == 0
    status = json.loads(capsys.readouterr().out)
    assert (status["release"], status["reports"]["clean"]["corrected_rows"]) == (4, 1)

    assert main(["report", "quality", root, "--as-of", "2022-03-15"]) == 0
    report = capsys.readouterr().out
    assert "| nonpositive_salary | 1 | 50.00 |" in report
    assert "| 2 | 2 | 2 | 0 | 0 | PASS | PASS |" in report
    assert "FAIL" not in report


def test_quality_report_flags_failed_checks_without_mart(spark, tmp_path, capsys):
    source_dir = write_tables(
        tmp_path, employees_raw=[employee(), employee(job_level="L3")]
    )
    assert main(["report", "quality", source_dir]) == 0
    report = capsys.readouterr().out
    assert [line for line in report.splitlines() if "FAIL" in line] == [
        "| Duplicate IDs | 1 | 0 |  | FAIL |",
        "| Invalid job_level | 1 | 0 |  | FAIL |",
        "| Unique employee_ids | 1 | 2 |  | FAIL |",
    ]
    assert "mart" not in report


@pytest.mark.parametrize(
    ("document", "sections"), [("exploration", 17), ("dashboard", 15)]
)
def test_reports_escape_special_characters_in_labels(
    spark, tmp_path, capsys, document, sections
):
    label = "a|b\nc"
    dimensions = DIMENSIONS | {
        "mart_department": [{"department_key": 1, "department_name": label}]
    }
    source_dir = write_tables(
        tmp_path,
        employees_raw=[employee(department=label)],
        mart_fact=[make_fact("E1")],
        **dimensions,
    )
    assert main(["report", document, source_dir]) == 0
    report = capsys.readouterr().out
    assert report.count("\n## ") == sections
    assert "| a\\|b c | 1 |" in report


def test_filter_options_are_applied_to_report(spark, tmp_path, capsys):
    facts = [
        make_fact(f"E{key}", hire_date_key=key, work_mode_key=key) for key in (1, 3, 4)
    ]
    source_dir = write_tables(tmp_path, mart_fact=facts, **DIMENSIONS)
    filter_args = ["--filter", "hire_year=2020", "--filter", "hire_year=2021"]
    assert main(["run", "work_mode_mix", source_dir, *filter_args]) == 0
    assert "|On-site|1|50.0|\n|Remote|1|50.0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_errors_print_message_and_return_nonzero_exit_code(spark, root, capsys):
    for command, message in [
        (["run", "no_such_job", root], "no job"),
        (["run", "check_mart", root, "--every", "1 minute"], "takes no every"),
        (["run", "check_mart", root], "no table fact_employee"),
        (["status", root], "Nothing has been published"),
    ]:
        assert main(command) == 1
        assert message in capsys.readouterr().err
