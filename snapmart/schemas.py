"""Explicit schemas for the tables that jobs read. No job uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
MONEY = DecimalType(10, 2)
TENURE = DecimalType(5, 1)


def _make_field(
    name: str, data_type: DataType, comment: str | None = None
) -> StructField:
    return StructField(
        name, data_type, metadata={"comment": comment} if comment else None
    )


LANDING_COMMENT = (
    "Employee records as the export delivered them. Nothing is repaired here."
)

# Columns of the CSV export, in file order.
LANDING = StructType(
    [
        _make_field(
            "employee_id", TEXT, "Staff number; meant to be unique, not yet checked."
        ),
        _make_field("full_name", TEXT),
        _make_field("department", TEXT),
        _make_field("job_title", TEXT),
        _make_field(
            "hire_date",
            TEXT,
            "Text as delivered; the clean layer reads it as yyyy-MM-dd.",
        ),
        _make_field(
            "performance_rating",
            TEXT,
            "Sometimes missing; the clean layer fills the gaps.",
        ),
        _make_field("experience_years", INT, "Years of work with any employer."),
        _make_field("status", TEXT),
        _make_field("work_mode", TEXT),
        _make_field("salary", MONEY, "Yearly pay."),
        _make_field(
            "year", INT, "The hire year according to the source; not relied on."
        ),
        _make_field("country", TEXT),
        _make_field("city", TEXT),
        _make_field("age", INT, "Years on the snapshot date."),
        _make_field("job_level", TEXT),
    ]
)

# The warehouse landing table adds lineage columns that record the source of each row.
TRACED_LANDING = StructType(
    [
        *LANDING.fields,
        _make_field(
            "file_name", TEXT, "The export file that delivered the row, if one did."
        ),
        _make_field(
            "last_change_id", LONG, "The change that delivered the row, if one did."
        ),
    ]
)

# Unparsed CSV records. record_no orders the records within a file; record 0 is the header.
CSV_RECORDS = StructType(
    [
        _make_field("file_name", TEXT),
        _make_field("record_no", LONG),
        _make_field("record_text", TEXT),
    ]
)

# Change data capture (CDC) events for the snapshot. Each carries the record's full after-image.
CHANGES = StructType(
    [
        _make_field("change_id", LONG),
        _make_field("changed_at", TimestampType()),
        _make_field("received_at", TimestampType()),
        _make_field("is_deleted", FLAG),
        *LANDING.fields,
    ]
)

CLEAN_COMMENT = (
    "Repaired employee records, one per landing row, with a flag for each repair."
)

CLEAN = StructType(
    [
        _make_field("employee_id", TEXT),
        _make_field("full_name", TEXT),
        _make_field("department", TEXT),
        _make_field("job_title", TEXT),
        _make_field("hire_date", DateType()),
        _make_field("hire_year", INT),
        _make_field("performance_rating", TEXT),
        _make_field("experience_years", INT),
        _make_field("age", LONG),
        _make_field("salary", DoubleType()),
        _make_field("was_exp_corrected", FLAG),
        _make_field("was_salary_corrected", FLAG),
        _make_field("was_age_corrected", FLAG),
        _make_field("was_rating_imputed", FLAG),
        _make_field("was_corrected", FLAG),
        _make_field("correction_count", INT),
        _make_field("tenure_years", TENURE),
        _make_field("status", TEXT),
        _make_field("work_mode", TEXT),
        _make_field("country", TEXT),
        _make_field("city", TEXT),
        _make_field("job_level", TEXT),
    ]
)

STAMPED_CLEAN = StructType([*CLEAN.fields, _make_field("cleaned_at", TimestampType())])

# Change events with the columns that are repaired or derived during cleaning.
CLEAN_CHANGES = StructType(
    [
        CHANGES["change_id"],
        CHANGES["employee_id"],
        CHANGES["changed_at"],
        CLEAN["experience_years"],
        CLEAN["age"],
        CLEAN["salary"],
        CLEAN["performance_rating"],
        CLEAN["hire_date"],
        CLEAN["tenure_years"],
        CLEAN["was_corrected"],
        CLEAN["correction_count"],
    ]
)
