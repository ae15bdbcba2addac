"""Jobs that clean the snapshot and report the values and rules behind each repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart import table_names
from snapmart.layers import clean
from snapmart.plans import cleaning, imputation
from snapmart.rules import SNAPSHOT_DATE
from snapmart.sources.tables import open_tables, read_raw
from snapmart.sources.warehouse import Warehouse


def clean_employees(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish and return the clean table, with every landing row repaired and flagged.

    Repairs experience, salary, age and rating, and derives the hire year and the tenure at
    ``as_of``. No rows are dropped. The stored table also has one ``cleaned_at`` timestamp per run.
    """
    with Warehouse.at(spark, warehouse).draft() as draft:
        clean.rebuild(draft, open_tables(spark, source), as_of)
    return clean.read_or_derive(draft)


def export_clean_csv(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the clean rows as CSV files and return the rows read back from them.

    The round trip is lossless: all strings are preserved, and nulls stay distinct from empty ones.
    """
    with Warehouse.at(spark, warehouse).draft() as draft:
        return clean.export(
            draft, clean.read_or_derive(open_tables(spark, source), as_of)
        )


def correction_audit_log(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return one audit row per repair: employee, column, rule, old and new value."""
    audit_log_df = cleaning.build_audit_log(
        cleaning.repair_snapshot(read_raw(spark, source))
    )
    with Warehouse.at(spark, warehouse).draft() as draft:
        return draft.write(table_names.CORRECTIONS, audit_log_df)


def salary_repair_medians(spark: SparkSession, source: str) -> DataFrame:
    """Return exact medians for imputing invalid salaries, per department and level and overall."""
    return imputation.compute_salary_medians(read_raw(spark, source))


def approx_salary_medians(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the imputation medians within 0.1% rank error, using one scan instead of two."""
    return imputation.estimate_salary_medians(read_raw(spark, source))


def department_rating_modes(spark: SparkSession, source: str) -> DataFrame:
    """Return each department's modal rating for imputation, its support, and whether it tied."""
    return imputation.rating_modes(read_raw(spark, source))


def impute_rating_stratified(spark: SparkSession, source: str) -> DataFrame:
    """Sample a rating for each unrated row, deterministically, from its department's distribution.

    Unlike mode imputation, this does not inflate the share of the most common rating.
    """
    return imputation.sample_missing_ratings(read_raw(spark, source))
