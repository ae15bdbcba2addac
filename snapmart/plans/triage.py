"""Data quality issues that cannot be fixed automatically and need manual correction at source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.dates import parse_iso_date, parse_candidate_dates
from snapmart.functions.labels import concat_matching_labels, first_matching_label
from snapmart.operators.joins import lookup
from snapmart.operators.keys import count_by_key
from snapmart.operators.sizing import materialize
from snapmart.operators.sparse import sparse_lookup
from snapmart.plans.clean_quality import repeated_ids
from snapmart.plans.column_profile import count_labels
from snapmart.plans.ingest import IS_DATA_RECORD


def find_id_conflicts(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and conflicting fields for each duplicate ID."""
    duplicates = sparse_lookup(
        raw, materialize(repeated_ids(raw)), ["employee_id"], "left_semi"
    )
    conflict_conditions = {
        field: F.expr(
            f"min({field}) < max({field}) OR count({field}) NOT IN (0, count(*))"
        )
        for field in raw.columns
        if field != "employee_id"
    }
    return (
        count_by_key(duplicates, raw.columns)
        .groupBy("employee_id")
        .agg(
            F.expr("sum(copies) AS records"),
            F.expr("count(*) AS versions"),
            F.nullif(concat_matching_labels(conflict_conditions), F.lit("")).alias(
                "conflicting_fields"
            ),
        )
    )


def find_label_variants(raw: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or punctuation.

    Labels are joined on a normalised alphanumeric key, which avoids pairwise comparison. The most
    frequent spelling is canonical, with ties going to the first in code-point order.
    """
    normalised_value = F.regexp_replace(F.lower("value"), r"[^\p{L}\p{M}\p{N}]", "")
    label_counts = materialize(
        count_labels(raw).withColumn("letters", normalised_value)
    )
    join_keys = ["column_name", "letters"]
    canonical_labels = label_counts.frame.groupBy(*join_keys).agg(
        F.expr("min_by(value, struct(-records, value)) AS usual_value"),
        F.expr("max(records) AS usual_records"),
    )
    return (
        lookup(
            label_counts.frame,
            label_counts.derive(canonical_labels),
            join_keys,
            "inner",
        )
        .where("value != usual_value AND letters != ''")
        .drop("letters")
    )


def unreadable_dates(raw: DataFrame) -> DataFrame:
    """Return the row count, problem and suggested date for each invalid ``hire_date`` value.

    Formats other than the expected yyyy-MM-dd are tried once per distinct value, not once per row.
    """
    problem_conditions = {
        "other_form": F.size("days") == 1,
        "ambiguous": F.size("days") > 1,
        "blank": ~F.col("hire_date").rlike(r"\S"),
        "no_such_day": F.col("hire_date").rlike("[0-9]+[-/.][0-9]+[-/.][0-9]+"),
        "no_date": F.lit(True),
    }
    unparseable = raw.where(
        F.isnotnull("hire_date") & parse_iso_date("hire_date").isNull()
    )
    return (
        count_by_key(unparseable, ["hire_date"])
        .withColumn("days", parse_candidate_dates("hire_date"))
        .select(
            "hire_date",
            F.expr("copies AS records"),
            first_matching_label(problem_conditions).alias("problem"),
            F.expr("IF(size(days) = 1, days[0], NULL) AS suggested_date"),
        )
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find files with the same data records, in any order, as a file whose name sorts earlier.

    Each file is fingerprinted by its record count, byte count and sum of 64-bit record hashes. All
    three support partial aggregation, so no file has to be sorted or moved to a single partition.
    """
    fingerprint_columns = ["records", "bytes", "hash_total"]
    fingerprints = materialize(
        records.where(IS_DATA_RECORD)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("sum(octet_length(record_text)) AS bytes"),
            F.expr("sum(CAST(xxhash64(record_text) AS decimal(20,0))) AS hash_total"),
        )
    )
    originals = fingerprints.frame.groupBy(*fingerprint_columns).agg(
        F.expr("min(file_name) AS same_as")
    )
    return (
        lookup(
            fingerprints.frame,
            fingerprints.derive(originals),
            fingerprint_columns,
            "inner",
        )
        .where("file_name != same_as")
        .select("file_name", "same_as", "records")
    )
