"""Jobs return the same results on an already populated warehouse. All rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from snapmart.cli import main
from snapmart.jobs import quality, star
from snapmart.jobs.cleaning import clean_employees, export_clean_csv
from snapmart.jobs.loading import load_raw_csv
from snapmart.plans.mart import Mart
from tests.support.compare import collect_rows
from tests.support.tables import (
    DIMENSIONS,
    make_change_event,
    make_csv_record,
    employee,
    export_records,
    make_fact,
    write_tables,
)

SNAPSHOT = [employee("A", salary=10), employee("B", salary=20), employee("C", salary=0)]
RAISE = make_change_event(1, "B", 1, salary=30)
HIRE = make_change_event(2, "D", 1, department="Plant", city="Alt")
EXPECTED_CHANGES = [
    ("B", "edited", 20, 30, "Good", "Good"),
    ("C", "reimputed", 15, 20, "Good", "Good"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    tables = {"employees_raw": SNAPSHOT, "employee_changes": [RAISE, HIRE]}
    return write_tables(
        source_dir, mart_fact=[make_fact("A"), make_fact("Z")], **tables, **DIMENSIONS
    )


def read_employee_cities(spark, root):
    mart = Mart.at(spark, root)
    return dict(
        collect_rows(mart.label(mart.facts, "city").select("employee_id", "city"))
    )


def test_star_schema_built_directly_after_load_uses_loaded_rows(spark, tmp_path, root):
    records = export_records(
        {"a.csv": [make_csv_record("E1"), make_csv_record("E2"), make_csv_record("E2")]}
    )
    assert main(["init", root]) == 0
    load_raw_csv(spark, write_tables(tmp_path, export_records=records), root)
    assert (
        dict(collect_rows(star.build_star_schema(spark, root, root)))["fact_employee"]
        == 1
    )
    assert collect_rows(star.reconcile_layers(spark, root))[0][:5] == (3, 3, 1, 2, 0)


def test_explicit_as_of_date_overrides_cleaning_date(spark, source, root):
    clean_employees(spark, source, root)
    later_date = date(2030, 12, 31)
    for job in (export_clean_csv, star.build_fact_employee):
        assert job(spark, root, as_of=later_date).first().tenure_years == Decimal(
            "10.8"
        )
    assert export_clean_csv(spark, root).first().tenure_years == Decimal("6.8")


def test_upserts_from_other_sources_preserve_fact_locations(
    spark, source, tmp_path, root
):
    star.build_star_schema(spark, source, root)
    other_source = write_tables(
        tmp_path, employees_raw=[employee(city="Aalt")], mart_location=[]
    )
    star.upsert_dim_location(spark, source, root)
    locations_df = star.upsert_dim_location(spark, other_source, root)
    assert sorted(collect_rows(locations_df)) == [
        (1, "Norland", "Aske", False, 0),
        (2, "Norland", "Aalt", True, 1),
    ]
    assert read_employee_cities(spark, root) == dict.fromkeys("ABC", "Aske")
    assert quality.check_mart(spark, root).where("status = 'FAIL'").isEmpty()
