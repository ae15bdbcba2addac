"""Row builders and writers for small test tables. All people, places and amounts are fictional."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from snapmart import schemas
from snapmart.sources.tables import SOURCE_TABLES

Record = dict[str, Any]

SCHEMAS = dict(SOURCE_TABLES.values())
FEED_START = datetime(2026, 7, 1, tzinfo=UTC)
CSV_HEADER = ",".join(name.title() for name in schemas.LANDING.names)

_DEFAULT_EMPLOYEE = {
    "full_name": "Ansa Verrin",
    "department": "Sales",
    "job_title": "Clerk",
    "hire_date": "2020-03-15",
    "performance_rating": "Good",
    "experience_years": 8,
    "status": "Active",
    "work_mode": "Remote",
    "salary": "50000.00",
    "year": 2020,
    "country": "Norland",
    "city": "Aske",
    "age": 40,
    "job_level": "Mid",
}
_DEFAULT_FACT = {
    "department_key": 1,
    "job_level_key": 1,
    "location_key": 1,
    "hire_date_key": 1,
    "performance_rating_key": 1,
    "status_key": 1,
    "work_mode_key": 1,
    "salary": "50000.00",
    "age": 40,
    "experience_years": 8,
    "tenure_years": "5.0",
}


def _members(table: str, *values: Any) -> list[Record]:
    natural_keys = (value if isinstance(value, tuple) else (value,) for value in values)
    columns = SCHEMAS[table].names
    return [
        dict(zip(columns, (key, *natural_key)))
        for key, natural_key in enumerate(natural_keys, 1)
    ]


_DIMENSION_MEMBERS = {
    "mart_department": ("Sales", "Plant", "Legal", "sales", "Closed"),
    "mart_job_level": ("Junior", "Mid", "Senior", "Director", "Trainee"),
    "mart_location": (
        ("Norland", "Aske"),
        ("Norland", "Brume"),
        ("Sudmark", "Aske"),
        ("", ""),
    ),
    "mart_date": (
        date(2020, 3, 15),
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2024, 2, 29),
    ),
    "mart_rating": (
        "Excellent",
        "Good",
        "Satisfactory",
        "Needs Improvement",
        "excellent",
    ),
    "mart_status": ("Active", "Terminated", "Retired", "terminated"),
    "mart_work_mode": ("Remote", "Hybrid", "On-site"),
}

# Dimension rows for the members above, with sequential surrogate keys starting at 1.
DIMENSIONS = {
    table: _members(table, *values) for table, values in _DIMENSION_MEMBERS.items()
}


def employee(employee_id: str | None = "E1", **values: Any) -> Record:
    """Build a landing row from valid defaults, with ``values`` as overrides."""
    return {"employee_id": employee_id, **_DEFAULT_EMPLOYEE, **values}


def make_fact(employee_id: str, **values: Any) -> Record:
    """Build a fact row referencing each dimension's first member, with ``values`` as overrides."""
    return {"employee_id": employee_id, **_DEFAULT_FACT, **values}


def make_change_event(
    change_id: int,
    employee_id: str | None,
    hour: float,
    delay_hours: float = 0,
    **values: Any,
) -> Record:
    """Build a change event that occurs ``hour`` hours after ``FEED_START``."""
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay_hours),
        "is_deleted": False,
        **employee(employee_id, **values),
    }


def make_delete_event(change_id: int, employee_id: str | None, hour: float) -> Record:
    null_values = dict.fromkeys(_DEFAULT_EMPLOYEE)
    return make_change_event(
        change_id, employee_id, hour, is_deleted=True, **null_values
    )


def make_csv_record(employee_id: str = "E1", **fields: str) -> str:
    """Build a CSV record. Fields are written verbatim, with no added quoting or escaping."""
    return ",".join(str(value) for value in employee(employee_id, **fields).values())


def export_records(files: Mapping[str, Iterable[str]]) -> list[Record]:
    """Build ``export_records`` rows from each file's data records, prepending a header."""
    return [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, records in files.items()
        for record_no, text in enumerate([CSV_HEADER, *records])
    ]


def write_csv_files(
    output_dir: Path, files: Mapping[str, Iterable[str]], newline: str = "\n"
) -> str:
    """Write each CSV file as a header followed by its data records."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        text = "".join(record + newline for record in [CSV_HEADER, *records])
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def write_tables(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Append the given rows to each named table in ``output_dir`` as a new Parquet part file."""
    for name, rows in tables.items():
        path = output_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(name, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
        )
    return str(output_dir)


def frame(spark: SparkSession, table: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from the rows using the named source table's schema."""
    return spark.createDataFrame(_to_arrow(table, rows), SCHEMAS[table])


def _to_arrow(table: str, rows: Iterable[Record]) -> pa.Table:
    def cast_decimals(row: Record) -> Record:
        decimal_columns = (
            name for name in ("salary", "tenure_years") if row.get(name) is not None
        )
        return row | {name: Decimal(str(row[name])) for name in decimal_columns}

    return pa.Table.from_pylist(
        [cast_decimals(row) for row in rows], to_arrow_schema(SCHEMAS[table])
    )
