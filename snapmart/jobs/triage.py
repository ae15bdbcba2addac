"""Jobs that list issues to fix at the source, because cleaning cannot safely infer the values."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans import triage
from snapmart.sources.tables import open_export, read_raw


def repeated_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List each duplicate employee id with the fields on which its rows conflict.

    The mart rejects all of these rows. One ``version`` means exact duplicates, so any can be kept.
    """
    return triage.find_id_conflicts(read_raw(spark, source))


def misspelt_labels(spark: SparkSession, source: str) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or punctuation.

    Each would become a separate dimension member and split a department or location in reports.
    """
    return triage.find_label_variants(read_raw(spark, source))


def unreadable_hire_dates(spark: SparkSession, source: str) -> DataFrame:
    """List each unparseable hire date with the reason and, if unambiguous, the intended date."""
    return triage.unreadable_dates(read_raw(spark, source))


def resent_export_files(spark: SparkSession, source: str) -> DataFrame:
    """Find export files that duplicate another file under a different name.

    Both would be loaded, and the mart would then reject every employee in them as a duplicate.
    """
    with open_export(spark, source) as records:
        return triage.find_duplicate_files(records)
