"""Data quality jobs for each layer. Every check is reported, and failures do not stop the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.layers import clean
from snapmart.plans import clean_quality, cleaning, mart_quality
from snapmart.plans.mart import Mart
from snapmart.sources.tables import open_tables, read_landing, read_raw


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the landing rows with each of the four repairable issues, and with any of them."""
    return clean_quality.count_issues(read_raw(spark, source))


def correction_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by number of repairs needed, to distinguish isolated errors from systemic ones."""
    return clean_quality.count_corrections(read_raw(spark, source))


def repair_impact_by_department(spark: SparkSession, source: str) -> DataFrame:
    """Compare payroll, age, experience and top ratings per department before and after repairs."""
    return clean_quality.compute_repair_impact(
        cleaning.repair_snapshot(read_raw(spark, source))
    )


def check_clean_layer(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Run the 21 clean layer checks: counts, ids, rules, nulls, domains and repair totals."""
    tables = open_tables(spark, source)
    raw_df = read_landing(tables)
    as_of = clean.resolve_snapshot_date(tables, as_of)
    return clean_quality.check_suite(raw_df, clean.read_or_derive(tables, as_of), as_of)


def clean_layer_scorecard(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return PASS or FAIL and the underlying counts for each of the 18 quality report checks."""
    tables = open_tables(spark, source)
    raw_df = read_landing(tables)
    as_of = clean.resolve_snapshot_date(tables, as_of)
    return clean_quality.build_scorecard(
        raw_df, clean.read_or_derive(tables, as_of), as_of
    )


def clean_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report violations of the clean table's key and rules, before and after repairs."""
    tables = open_tables(spark, source)
    raw_violations_df = clean_quality.check_layer_constraints(
        "raw", read_landing(tables)
    )
    return raw_violations_df.unionByName(
        clean_quality.check_layer_constraints("clean", clean.read_or_derive(tables))
    )


def clean_summary_report(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Summarise the snapshot in nine text lines: size, distinct counts, hire years and tenures."""
    return clean_quality.build_summary_report(
        clean.read_labels(open_tables(spark, source), as_of)
    )


def check_mart(spark: SparkSession, source: str) -> DataFrame:
    """Run the 18 mart checks: table sizes, orphans per foreign key, and implausible measures."""
    return mart_quality.check_suite(Mart.at(spark, source))


def mart_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys missing from their dimension, with the affected employees and payroll."""
    return mart_quality.orphan_keys(Mart.at(spark, source))


def mart_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report violations of each key, not-null, length and foreign key constraint of a mart.

    Marts built by this library are validated before publishing. Externally supplied marts are not.
    """
    return mart_quality.constraint_violations(Mart.at(spark, source))
