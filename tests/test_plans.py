"""Tests for the physical plan properties that job performance depends on."""

import re

import pyarrow.parquet as pq
import pytest

from snapmart.jobs import dashboards, profiling, quality, star
from snapmart.layers.clean import read_duplicate_ids
from snapmart.plans import comparison
from snapmart.plans.mart import Mart
from snapmart.sources.tables import open_tables, read_landing
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df, table):
    """Return the set of columns read by each scan of the table."""
    schemas = re.findall(
        rf"{table}\.parquet\]\n(?:.*\n)??ReadSchema: struct<(.*)>",
        get_physical_plan(df),
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (dashboards.headcount_by_department, "mart_fact", {"department_key"}),
        (
            dashboards.payroll_cost,
            "mart_fact",
            {"department_key", "job_level_key", "salary"},
        ),
        (dashboards.hiring_trend_and_growth, "mart_fact", {"hire_date_key"}),
        (profiling.hiring_heatmap, "employees_raw", {"hire_date"}),
        (
            quality.data_quality_report,
            "employees_raw",
            {"experience_years", "salary", "age", "performance_rating"},
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, sample_dir, job, table, columns
):
    assert get_scanned_columns(job(spark, sample_dir), table) == [columns]


def test_mart_checks_share_one_fact_table_scan(spark, sample_dir):
    assert (
        len(get_scanned_columns(quality.check_mart(spark, sample_dir), "mart_fact"))
        == 1
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (
            lambda tables: comparison.diff_employees(
                read_landing(tables), Mart(tables.read)
            ),
            2,
        ),
    ],
)
def test_each_large_table_is_shuffled_once(spark, sample_dir, plan, shuffles):
    assert (
        get_plan_operators(plan(open_tables(spark, sample_dir))).count("Exchange")
        == shuffles
    )


def test_dashboard_filter_is_pushed_down_to_fact_table_scan(spark, sample_dir):
    plan = get_physical_plan(
        dashboards.headcount_by_department(spark, sample_dir, {"hire_year": [2020]})
    )
    assert "GreaterThanOrEqual(hire_date_key," in plan


def test_multiple_groupings_share_one_fact_table_scan(any_spark, awkward_dir):
    mart = Mart.at(any_spark, awkward_dir)
    groupings = [
        ("country",),
        ("city",),
        ("hire_year", "department_name"),
        ("department_name",),
    ]
    for grouping, totals_df in zip(
        groupings, mart.totals_by_each(groupings), strict=True
    ):
        assert not get_scanned_columns(totals_df, "mart_fact")
        assert_same_rows(collect_rows(totals_df), collect_rows(mart.totals(*grouping)))


def test_each_fact_file_is_sorted_by_hire_date(spark, sample_dir, root):
    star.build_star_schema(spark, sample_dir, root)
    files = Mart.at(spark, root).facts.inputFiles()
    keys_per_file = [pq.read_table(file)["hire_date_key"].to_pylist() for file in files]
    assert any(keys_per_file) and keys_per_file == [
        sorted(keys) for keys in keys_per_file
    ]
