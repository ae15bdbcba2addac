"""Results worked out by hand, with ties, nulls and orphan keys. All rows are made up."""

from datetime import date
from decimal import Decimal

import pytest

from snapmart.jobs import dashboards, loading, profiling, quality
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    DIMENSIONS,
    make_csv_record,
    employee,
    export_records,
    make_fact,
    write_tables,
)

ORPHAN_KEY = 99
HOURS_PER_MONTH = 31 * 24


@pytest.fixture
def run(spark, tmp_path):
    def job_rows(job, **tables):
        return collect_rows(
            job(spark, write_tables(tmp_path / job.__name__, **tables, **DIMENSIONS))
        )

    return job_rows


def make_employee_matching_fact(employee_id, **values):
    """A landing row that agrees with an ordinary fact, except in the values given."""
    return (
        employee(employee_id, job_level="Junior", performance_rating="Excellent")
        | values
    )


def test_workforce_cube(run):
    facts = [
        make_fact("A", salary=10, tenure_years=1),
        make_fact("B", salary=30, tenure_years=2, hire_date_key=3),
        make_fact("C", salary=80, tenure_years=6, department_key=ORPHAN_KEY),
    ]
    rows = run(dashboards.workforce_cube, mart_fact=facts)
    assert len(rows) == 4 * (3 + 2 + 2 + 1)
    assert_same_rows(
        [row[:6] + (float(row[6]), *row[7:]) for row in rows if row[0] in (7, 14, 15)],
        [
            (7, "Sales", None, None, None, 2, 40.0, 20.0, 1.5),
            (7, None, None, None, None, 1, 80.0, 80.0, 6.0),
            (14, None, None, None, 2020, 2, 90.0, 45.0, 3.5),
            (14, None, None, None, 2021, 1, 30.0, 30.0, 2.0),
            (15, None, None, None, None, 3, 120.0, 40.0, 3.0),
        ],
    )


def test_department_salary_ranking(run):
    pay = [
        (1, 10),
        (1, 30),
        (2, 20),
        (3, 25),
        (3, -5),
        (ORPHAN_KEY, 900),
        (ORPHAN_KEY - 1, 100),
    ]
    facts = [
        make_fact(f"E{no}", department_key=key, salary=s)
        for no, (key, s) in enumerate(pay)
    ]
    assert_same_rows(
        run(dashboards.department_salary_ranking, mart_fact=facts),
        [
            ("Sales", 2, 20.0, 1),
            ("Plant", 1, 20.0, 1),
            ("Legal", 2, 10.0, 3),
            (None, 2, 500.0, None),
        ],
    )


def test_turnover_by_hire_cohort(run):
    facts = [
        make_fact("terminated", status_key=2),
        make_fact("in lower case", status_key=4, hire_date_key=2),
        make_fact("no status", status_key=ORPHAN_KEY),
        make_fact("active"),
        make_fact("no department", status_key=2, department_key=ORPHAN_KEY),
        make_fact("next year", hire_date_key=3),
        make_fact("no date", status_key=2, hire_date_key=ORPHAN_KEY),
    ]
    assert_same_rows(
        run(dashboards.turnover_by_hire_cohort, mart_fact=facts),
        [
            (2020, "Sales", 4, 1, 25.0, 40.0),
            (2020, None, 1, 1, 100.0, 40.0),
            (2021, "Sales", 1, 0, 0.0, 0.0),
        ],
    )


def test_infer_export_schema(run):
    records = [
        make_csv_record(experience_years='" +7 "', salary="5", year="", age="n/a"),
        make_csv_record(experience_years="9" * 30, salary="5.0", year='""', age="4."),
        "too,short",
    ]
    rows = run(
        loading.infer_export_schema,
        export_records=export_records({"a": records, "b": []}),
    )
    by_field = {row[:2]: row[2:] for row in rows}
    assert len(rows) == 30
    assert by_field["a", 5] == by_field["a", 14] == ("text", 0, 0, 0, 2)
    assert by_field["a", 7] == ("integer", 0, 2, 0, 0)
    assert by_field["a", 10] == ("decimal", 0, 1, 1, 0)
    assert by_field["a", 11] == ("unknown", 2, 0, 0, 0)
    assert by_field["b", 1] == ("unknown", 0, 0, 0, 0)


def test_mart_orphan_keys(run):
    facts = [
        make_fact("sound"),
        make_fact("a", status_key=ORPHAN_KEY, salary=-5),
        make_fact("B", status_key=ORPHAN_KEY, hire_date_key=0, salary=20),
        make_fact("C", status_key=ORPHAN_KEY + 1, salary=1),
    ]
    assert sorted(run(quality.mart_orphan_keys, mart_fact=facts)) == [
        ("hire_date_key", 0, 1, 20, "B"),
        ("status_key", ORPHAN_KEY, 2, 15, "B"),
        ("status_key", ORPHAN_KEY + 1, 1, 1, "C"),
    ]


def test_repair_impact_by_department(run):
    """The median of Sales is 15.005, and its tie between ratings goes to Excellent."""
    unknown = dict.fromkeys(
        "department salary age experience_years performance_rating".split()
    )
    snapshot = [
        employee(salary="10.00", performance_rating="Excellent"),
        employee(salary="20.01"),
        employee(salary=-6, age=19, experience_years=-4, performance_rating=None),
        employee(**unknown),
    ]
    payrolls = (Decimal("24.010"), Decimal("45.015"))
    assert_same_rows(
        run(quality.repair_impact_by_department, employees_raw=snapshot),
        [
            ("Sales", 3, 1, *payrolls, 33.0, 34.0, 4.0, 16 / 3, 50.0, 200 / 3),
            (None, 1, 1, *[None] * 8),
        ],
    )


def test_clean_layer_scorecard(run):
    faulty = employee("B", salary=0, age=20, job_level="L3")
    snapshot = [*map(employee, ["A", "A", None, None]), faulty]
    rows = run(quality.clean_layer_scorecard, employees_raw=snapshot)
    assert len(rows) == 18
    assert sorted(row for row in rows if row[1]) == [
        ("Correction flags total", 1, 1, 2, "PASS"),
        ("Duplicate IDs", 2, 0, None, "FAIL"),
        ("Invalid job_level", 1, 0, None, "FAIL"),
        ("NULL - employee_id", 2, 0, None, "FAIL"),
        ("Row count - raw vs clean", 5, 5, None, "PASS"),
        ("Unique employee_ids", 2, 5, None, "FAIL"),
    ]


def test_age_box_by_department(run):
    """The fences of Sales are 28 and 36: one age lies on the first, one beyond the second."""
    ages = {
        "Sales": [28, 31, 32, 33, 37, None],
        "Plant": [30, 34],
        "Legal": [None],
        None: [50],
    }
    snapshot = [
        employee(department=name, age=age) for name in ages for age in ages[name]
    ]
    assert sorted(run(profiling.age_box_by_department, employees_raw=snapshot)) == [
        ("Plant", 1, 2, 31, 32, 33, 30, 34, 0),
        ("Sales", 2, 5, 31, 32, 33, 28, 33, 1),
    ]


def test_tenure_box_by_department(run):
    """The tenures are 0, 1, 2, 3 and 20. The last three dates are too late or unreadable."""
    days = ["2027-01-18", "2025-12-31", "2024-12-31", "2023-12-31", "2006-12-31"]
    snapshot = [
        employee(hire_date=day) for day in [*days, "2027-01-19", "2021-02-30", None]
    ]
    rows = run(profiling.tenure_box_by_department, employees_raw=snapshot)
    assert rows == [("Sales", 1, 5, 1, 2, 3, 0, 3, 1)]


def test_salary_box_by_level(run):
    pay = {
        "Director": [10, 20, 30, 200, 0, None],
        "Mid": [7, 7],
        "Junior": [-1],
        "mid": [9],
    }
    snapshot = [
        employee(job_level=level, salary=salary)
        for level in pay
        for salary in pay[level]
    ]
    assert sorted(run(profiling.salary_box_by_level, employees_raw=snapshot)) == [
        ("Director", 4, 4, 17.5, 25, 72.5, 10, 30, 1),
        ("Mid", 2, 2, 7, 7, 7, 7, 7, 0),
    ]
