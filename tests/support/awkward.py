"""Generators for a full set of source tables in which nearly every row is an edge case.

All data is synthetic, including the malformed CSV records.
"""

import random
from collections.abc import Mapping, Sequence

from tests.support.tables import (
    CSV_HEADER,
    DIMENSIONS,
    Record,
    make_change_event,
    make_csv_record,
    make_delete_event,
    employee,
    export_records,
    make_fact,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded\t",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends with a return\r",
    "\n",
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "# no comment",
    "\ufeffmarked",
    "nul\x00inside",
    "\x00",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
)

_EMPLOYEE_VALUES = {
    "full_name": EDGE_CASE_TEXTS,
    "department": (
        "Plant",
        "sales",
        "Sales ",
        "",
        "\uff5e",
        "\U0001f600" * 100,
        "d" * 101,
    ),
    "job_title": (*EDGE_CASE_TEXTS, "long " * 5_000),
    "hire_date": (
        *(
            "2020-02-29",
            "2021-02-29",
            "2019-12-31",
            "2026-12-31",
            "2027-01-18",
            "2027-01-19",
        ),
        *(
            "2020-3-5",
            " 2020-03-05",
            "2020-03-05\n",
            "2020-03-05T00",
            "03/05/2020",
            "2020",
            "",
        ),
        *("0000-01-01", "2020-13-01", "2016-05-31", "\u0662020-03-05"),
    ),
    "performance_rating": (
        None,
        "Excellent",
        "Satisfactory",
        "Needs Improvement",
        "good",
        "",
    ),
    "experience_years": (-3, 0, 18, 19, INT_MAX, INT_MIN),
    "status": ("Terminated", "", "s" * 20, "s" * 21),
    "work_mode": ("Hybrid", "remote", "w" * 21),
    "salary": (
        "0",
        "-1",
        "0.01",
        "50000.01",
        "61000.55",
        "1000000",
        "99999999.99",
        "-99999999.99",
    ),
    "year": (0, 1999),
    "country": ("Sudmark", "", "c" * 101),
    "city": ("Brume", "aske", "", "c" * 100, "c" * 101),
    "age": (0, 21, 22, 29, 30, 99, INT_MIN, INT_MAX),
    "job_level": ("Junior", "Senior", "junior", "", "l" * 51, "ends with a return\r"),
}

# Surrogate key assigned to the duplicate of each dimension's first member.
DUPLICATE_MEMBER_KEY = 50

_FACT_VALUES = {
    "department_key": (2, 2, 3, 4, 98, 99, DUPLICATE_MEMBER_KEY),
    "job_level_key": (2, 3, 4, 5, 98, 99, DUPLICATE_MEMBER_KEY),
    "location_key": (2, 3, 4, -1, 2**40, DUPLICATE_MEMBER_KEY),
    "hire_date_key": (2, 3, 4, 0, 20200315, DUPLICATE_MEMBER_KEY),
    "performance_rating_key": (2, 3, 4, 5, 99, DUPLICATE_MEMBER_KEY),
    "status_key": (2, 2, 3, 4, 99, DUPLICATE_MEMBER_KEY),
    "work_mode_key": (2, 3, 99, DUPLICATE_MEMBER_KEY),
    "salary": ("0", "-5.55", "0.01", "50000.01", "50001.00", "72000.10", "99999999.99"),
    "age": (17, 18, -1, INT_MAX),
    "experience_years": (0, -2, INT_MAX),
    "tenure_years": ("-0.1", "0", "1.9", "2", "9.9", "10", "9999.9"),
}

GOOD_RECORDS = (
    make_csv_record("G1", full_name='"Verrin, ""Ansa"""', job_title='"two\nlines"'),
    make_csv_record("G2", full_name='""', job_title="", city=" back\\slash "),
    make_csv_record("G3", experience_years=" +007 ", age='" 40"', year="-2147483648"),
    make_csv_record("G4", salary="1.005", experience_years="2147483647"),
    make_csv_record("G5", salary="-1.005", performance_rating=""),
    make_csv_record("G6", salary="99999999.994" + "9" * 60),
    make_csv_record("G7", salary="0" * 60 + "12.5", age="0" * 60 + "33"),
    make_csv_record("G8", salary='"-0.004"', job_title='"' + '"",\r\n' * 3_000 + '"'),
    make_csv_record("G8", hire_date="someday"),
    "," * 14,
)

# Each entry is (record text, expected rejection reason, expected failing column).
BAD_RECORDS = (
    (make_csv_record(full_name='"never closed'), "quoting", None),
    (make_csv_record(full_name='stray " quote'), "quoting", None),
    (make_csv_record(full_name='"closed" early'), "quoting", None),
    (make_csv_record(full_name=' "opened late"'), "quoting", None),
    (make_csv_record(full_name="bare\nbreak"), "quoting", None),
    (make_csv_record(job_level="Mid\n"), "quoting", None),
    (make_csv_record(job_level="Mid,extra", age="x"), "field_count", None),
    ("E1,too,few", "field_count", None),
    ("", "field_count", None),
    (CSV_HEADER, "number", "experience_years"),
    (make_csv_record(age="12.0"), "number", "age"),
    (make_csv_record(age='""'), "number", "age"),
    (make_csv_record(age=" "), "number", "age"),
    (make_csv_record(age="-"), "number", "age"),
    (make_csv_record(age="\t40"), "number", "age"),
    (make_csv_record(age='"40\n"'), "number", "age"),
    (make_csv_record(age='"""40"""'), "number", "age"),
    (make_csv_record(age="\u0664\u0660"), "number", "age"),
    (make_csv_record(year="2147483648", age="x"), "number", "year"),
    (make_csv_record(salary="99999999.995"), "number", "salary"),
    (make_csv_record(salary="1" + "0" * 60), "number", "salary"),
    (make_csv_record(salary="1e3"), "number", "salary"),
    (make_csv_record(salary=".5"), "number", "salary"),
    (make_csv_record(salary="5."), "number", "salary"),
    (make_csv_record(salary='"1,000"'), "number", "salary"),
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate all source tables deterministically from the given seed."""
    rng = random.Random(seed)
    files = {
        "good.csv": GOOD_RECORDS,
        "again.csv": GOOD_RECORDS[-3:],
        "resent.csv": GOOD_RECORDS[-3:][::-1],
        "header only.csv": [],
        "bad.csv": [*GOOD_RECORDS[:2], *(text for text, _, _ in BAD_RECORDS)],
        "all bad.csv": [""],
    }
    return {
        "employees_raw": _generate_employees(rng),
        "export_records": export_records(files),
        "employee_changes": _generate_changes(rng),
        "mart_fact": [
            make_fact(f"E{i}", **_sample_edge_cases(rng, _FACT_VALUES, 0.4))
            for i in range(300)
        ],
        **{
            name: [*members, _duplicate_member(members[0])]
            for name, members in DIMENSIONS.items()
        },
    }


def _duplicate_member(member: Record) -> Record:
    key_column = next(iter(member))
    return member | {key_column: DUPLICATE_MEMBER_KEY}


def _generate_employees(rng: random.Random) -> list[Record]:
    ids = [f"E{i}" for i in range(100, 400)] + ["E100", "E101", "e102", "", None, None]
    rows = [
        employee(employee_id, **_sample_employee_edge_cases(rng))
        for employee_id in [*ids, "i" * 20, "i" * 21]
    ]
    return [
        *rows,
        *rows[10:15],
        *[employee("PENDING")] * 150,
        *[dict.fromkeys(employee())] * 2,
        *(employee(text, full_name=text, job_level=text) for text in EDGE_CASE_TEXTS),
        # The median valid salary falls on a half cent (3.515), and the ratings tie for the mode.
        employee("H1", department="Half", salary="2.02", performance_rating="Good"),
        employee(
            "H2", department="Half", salary="5.01", performance_rating="Excellent"
        ),
        employee("H3", department="Half", salary="-1", performance_rating=None),
        # This department has no valid values to impute from.
        employee("N1", department="None", salary="0", performance_rating=None),
        # Each outlier masks the next, so trimming takes multiple passes.
        *(
            employee(f"T{power}", department="Tail", salary=2**power)
            for power in range(1, 24)
        ),
    ]


def _generate_changes(rng: random.Random) -> list[Record]:
    ids = [
        *(f"E{i}" for i in range(90, 130)),
        "PENDING",
        "H1",
        "",
        None,
        *["E105"] * 20,
    ]
    changes = []
    for change_id in range(400):
        employee_id = rng.choice(ids)
        hour = rng.randrange(200) / 2
        if rng.random() < 0.15:
            changes.append(make_delete_event(change_id, employee_id, hour))
        else:
            delay_hours = rng.choice((0, -1, 24, 24.001, 700))
            overrides = _sample_employee_edge_cases(rng) if rng.random() < 0.6 else {}
            changes.append(
                make_change_event(
                    change_id, employee_id, hour, delay_hours, **overrides
                )
            )
    return changes + rng.sample(changes, 40)


def _sample_employee_edge_cases(rng: random.Random) -> Record:
    null_overrides = _sample_edge_cases(
        rng, dict.fromkeys(_EMPLOYEE_VALUES, (None,)), 0.03
    )
    return _sample_edge_cases(rng, _EMPLOYEE_VALUES, 0.3) | null_overrides


def _sample_edge_cases(
    rng: random.Random, choices: Mapping[str, Sequence], probability: float
) -> Record:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }
