"""Jobs that profile the raw snapshot to find what needs repair.

These jobs apply no repairs, include duplicate rows, and compare strings exactly.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.sizing import materialize
from snapmart.plans import column_profile, exploration
from snapmart.rules import SNAPSHOT_DATE
from snapmart.sources.tables import read_raw
from snapmart.sources.warehouse import Warehouse


def explore_raw_snapshot(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row of key findings: size, distinct counts, median salary and the main defects.

    The shape, column types, a preview and a text summary are logged and saved to the warehouse
    as the ``exploration`` report.
    """
    raw_df = read_raw(spark, source)
    findings_df = materialize(exploration.compute_key_findings(raw_df)).frame
    with Warehouse.at(spark, warehouse).draft() as draft:
        draft.report("exploration", exploration.overview(raw_df, findings_df.first()))
    return findings_df


def profile_numeric_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, spread, min, max and exact quartiles of the four numeric columns."""
    return column_profile.summarise_numeric_columns(read_raw(spark, source))


def profile_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in each column and rank the incomplete columns."""
    return column_profile.count_missing_values(read_raw(spark, source))


def profile_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Count exact duplicate rows and duplicates by employee id, excluding first occurrences."""
    return column_profile.count_duplicates(read_raw(spark, source))


def profile_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank the values of each categorical column by frequency. Misspellings tend to rank last."""
    return column_profile.compute_value_counts(read_raw(spark, source))


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile all columns in a single scan, with approximate distinct counts and quartiles."""
    return column_profile.build_approx_profile(read_raw(spark, source))


def profile_level_pyramid(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of all rows at each of the four job levels, most senior first."""
    return exploration.build_level_pyramid(read_raw(spark, source))


def profile_rating_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of rated rows with each of the four ratings, best first."""
    return exploration.compute_rating_distribution(read_raw(spark, source))


def rating_mix_by_department(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each rating within each department."""
    return exploration.compute_rating_shares_by_department(read_raw(spark, source))


def anomalies_by_department(spark: SparkSession, source: str) -> DataFrame:
    """Rank departments by their invalid salaries and impossible ages."""
    return exploration.rank_departments_by_anomalies(read_raw(spark, source))


def age_experience_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample 10,000 rows deterministically to plot age against experience, flagging violations."""
    return exploration.sample_age_experience(read_raw(spark, source))


def age_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return an age histogram with 30 equal-width bins and the median."""
    return exploration.build_age_histogram(read_raw(spark, source))


def tenure_histogram(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a tenure histogram with 30 equal-width bins and quartiles, excluding future hires."""
    return exploration.build_tenure_histogram(read_raw(spark, source), as_of)


def salary_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of positive salaries with 50 equal-width bins and the median."""
    return exploration.build_salary_histogram(read_raw(spark, source))


def age_box_by_department(spark: SparkSession, source: str) -> DataFrame:
    """Return age quartiles, whiskers and outliers per department, youngest department first."""
    return exploration.build_age_boxplot(read_raw(spark, source))


def tenure_box_by_department(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return tenure quartiles, whiskers and outliers per department, lowest median first."""
    return exploration.build_tenure_boxplot(read_raw(spark, source), as_of)


def salary_box_by_level(spark: SparkSession, source: str) -> DataFrame:
    """Return quartiles, whiskers and outliers of positive salaries per job level."""
    return exploration.build_salary_boxplot(read_raw(spark, source))


def salary_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find employees whose positive salary is outside the box-plot fences of their job level."""
    return exploration.find_salary_outliers(read_raw(spark, source))


def salary_bands_trimmed(spark: SparkSession, source: str) -> DataFrame:
    """Compute a salary band for each department and level after trimming outliers.

    Removing box-plot outliers narrows the interquartile range and can expose new ones, so trimming
    repeats until none remain.
    """
    return exploration.compute_salary_bands(read_raw(spark, source))


def hire_date_span(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest and latest hire dates, with counts of missing or unparseable dates."""
    return exploration.summarise_hire_dates(read_raw(spark, source))


def hiring_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Return hire counts as a year-by-month matrix, with yearly totals."""
    return exploration.build_hiring_heatmap(read_raw(spark, source))
