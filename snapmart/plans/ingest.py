"""Validate CSV records and parse them into typed landing rows. Loading is all-or-nothing per file.

Records have ``file_name``, ``record_no`` and ``record_text``. Validation runs map-side and only
per-file counts are shuffled, so one large file parallelises as well as many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions import csv_fields
from snapmart.functions.labels import first_matching_label
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import materialize
from snapmart.operators.totals import alias_expressions, union_all
from snapmart.schemas import LANDING, TEXT

FIELD_COUNT = len(LANDING)
LOADED = "LOADED"
REFUSED = "REFUSED"

# Record 0 of every file is its header.
IS_DATA_RECORD = "record_no != 0"


def bad_records(records: DataFrame) -> DataFrame:
    """Return the raw records that violate the landing schema, with the first failure ``reason``.

    The reasons are quoting, field_count, number and encoding. For an invalid number, ``bad_column``
    names the column. Invalid UTF-8 bytes in a record are shown as replacement characters.
    """
    invalid_number_conditions = {
        column.name: ~csv_fields.is_valid_number(
            F.expr(f"fields[{index}]"), column.dataType
        )
        for index, column in enumerate(LANDING)
        if column.dataType != TEXT
    }
    has_expected_field_count = F.size("fields") == FIELD_COUNT
    reasons = {
        "quoting": F.isnull("fields"),
        "field_count": ~has_expected_field_count,
        "number": F.isnotnull("bad_column"),
        "encoding": ~F.is_valid_utf8("record_text"),
    }
    needs_full_validation = ~csv_fields.matches_schema_fast(
        F.col("record_text"), LANDING
    )
    return (
        _with_parsed_fields(records.where(IS_DATA_RECORD).where(needs_full_validation))
        .withColumn(
            "bad_column",
            F.when(
                has_expected_field_count,
                first_matching_label(invalid_number_conditions),
            ),
        )
        .withColumn("reason", first_matching_label(reasons))
        .selectExpr(
            "file_name",
            "record_no",
            # A filter would be pushed below the projections and re-parse the record for every
            # field reference. A generator drops the same rows without predicate pushdown.
            "explode(IF(reason IS NULL, NULL, array(reason))) AS reason",
            "bad_column",
            "make_valid_utf8(record_text) AS record_text",
        )
    )


def summarise_file_validation(records: DataFrame, bad: DataFrame) -> DataFrame:
    """Return each file's source, ``bad`` and loaded record counts, status and first bad record."""
    source_records = records.selectExpr("file_name", f"{IS_DATA_RECORD} AS is_sent")
    return (
        union_all(
            [source_records, bad.selectExpr("file_name", "record_no AS bad_record_no")]
        )
        .groupBy("file_name")
        .agg(
            F.expr("count_if(is_sent) AS source_records"),
            F.expr("count(bad_record_no) AS bad_records"),
            F.expr("min(bad_record_no) AS first_bad_record_no"),
        )
        .selectExpr(
            "file_name",
            "source_records",
            "bad_records",
            "IF(bad_records = 0, source_records, 0) AS loaded_rows",
            f"IF(bad_records = 0, '{LOADED}', '{REFUSED}') AS status",
            "first_bad_record_no",
        )
    )


def landing_rows(records: DataFrame, bad: DataFrame) -> DataFrame:
    """Return typed rows, with their ``file_name``, from files that have no ``bad`` records."""
    rejected_files = materialize(bad.select("file_name").distinct())
    return (
        lookup(
            records.where(IS_DATA_RECORD), rejected_files, ["file_name"], "left_anti"
        )
        .withColumn(
            "texts", csv_fields.parse_string_fields(F.col("record_text"), LANDING)
        )
        .select("file_name", *csv_fields.cast_fields("texts", LANDING))
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer each field's type per file, with counts of missing, integer, decimal and text values.

    Inference uses all values rather than a sample. Records that cannot be parsed into the expected
    fields are excluded from the counts, but their file is still listed.
    """
    is_well_formed = f"{IS_DATA_RECORD} AND size(fields) = {FIELD_COUNT}"
    null_fields = f"array_repeat(CAST(NULL AS string), {FIELD_COUNT})"
    count_exprs = {
        f"{kind}_values": f"sum(IF(kind = {kind_code}, count, 0))"
        for kind, kind_code in csv_fields.FIELD_KINDS.items()
    }
    return (
        _with_parsed_fields(records)
        .selectExpr(
            "file_name",
            f"posexplode(IF({is_well_formed}, fields, {null_fields})) AS (no, field)",
        )
        .groupBy(
            "file_name", "no", csv_fields.infer_field_kind(F.col("field")).alias("kind")
        )
        .count()
        .groupBy("file_name", F.expr("no + 1 AS field_no"))
        .agg(*alias_expressions(count_exprs))
        .selectExpr(
            "file_name",
            "field_no",
            """CASE WHEN text_values > 0 THEN 'text'
                    WHEN decimal_values > 0 THEN 'decimal'
                    WHEN integer_values > 0 THEN 'integer'
                    ELSE 'unknown' END AS inferred_type""",
            *count_exprs,
        )
    )


def _with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array column, which is null for records with malformed quoting."""
    text = F.col("record_text")
    fields = F.when(csv_fields.is_well_quoted(text), csv_fields.split_fields(text))
    return records.withColumn("fields", fields)
