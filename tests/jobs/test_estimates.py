"""Tests that compare sampling, random imputation and sketches against exact results."""

import logging
import math
from collections import Counter, defaultdict

import pytest

from snapmart.jobs.cleaning import approx_salary_medians
from snapmart.jobs.profiling import (
    age_experience_sample,
    approx_column_profile,
    explore_raw_snapshot,
)
from snapmart.operators import sampling
from snapmart.operators.quantiles import QUARTILES
from snapmart.operators.sampling import sample_rows
from snapmart.plans.column_profile import NUMERIC_COLUMNS
from snapmart.plans.imputation import sample_missing_ratings
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import employee, frame

SCATTER_POINTS_SQL = """
    SELECT employee_id, department, age, experience_years,
        coalesce(age::BIGINT - experience_years < 22, false)
    FROM employees_raw"""


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_ranks(estimate, values, p, rank_error):
    values = [float(value) for value in values]
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= (p + rank_error) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1 - p + rank_error) * len(values) + 1
    )


def test_approx_medians_are_within_rank_error(spark, folder):
    salaries = defaultdict(list, {("global", None, None): []})
    valid_salaries_sql = (
        "SELECT department, job_level, salary FROM employees_raw WHERE salary > 0"
    )
    for department, level, salary in collect_rows(run_sql(valid_salaries_sql, folder)):
        salaries["global", None, None].append(salary)
        if department is not None and level is not None:
            salaries["group", department, level].append(salary)

    estimates = approx_salary_medians(spark, folder).collect()
    assert len(estimates) == len(salaries)
    for *group_key, count, median in estimates:
        assert count == len(salaries[*group_key])
        if count:
            assert_within_ranks(median, salaries[*group_key], 0.5, 0.001)
        else:
            assert median is None


def test_approx_profile_is_close_to_exact_profile(spark, folder):
    columns = run_sql("SELECT * FROM employees_raw", folder).to_pydict()
    profile = approx_column_profile(spark, folder).collect()
    assert sorted(row.column_name for row in profile) == sorted(columns)
    for row in profile:
        values = [value for value in columns[row.column_name] if value is not None]
        assert row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.02)
        for name, p in QUARTILES.items():
            if values and row.column_name in NUMERIC_COLUMNS:
                assert_within_ranks(row[name], values, p, 0.005)
            else:
                assert row[name] is None


def test_scatter_sample_is_representative_subset(spark, folder):
    population = collect_rows(run_sql(SCATTER_POINTS_SQL, folder))
    sample = collect_rows(age_experience_sample(spark, folder))
    assert len(sample) == min(len(population), 10_000)
    assert not Counter(sample) - Counter(population)
    for column_index in (1, 4):
        sample_counts = Counter(row[column_index] for row in sample)
        for value, count in Counter(row[column_index] for row in population).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(population), abs=0.025
            )


def test_sampling_is_uniform_over_duplicates_and_independent_of_partitioning(any_spark):
    df = any_spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id) AS value")
    sample = collect_rows(sample_rows(df, 3_000, seed=1))
    assert sample.count((None,)) == pytest.approx(1_000, abs=100)
    assert len(sample) == 3_000
    assert_same_rows(
        collect_rows(sample_rows(df.repartition(5), 3_000, seed=1)), sample
    )
    assert set(collect_rows(sample_rows(df, 3_000, seed=2))) != set(sample)


def test_prefiltering_large_table_does_not_change_sample(spark, monkeypatch):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -int(sqrt(id)) ELSE id END"
    )
    df = spark.range(1_500_000).selectExpr(f"{value_expr} AS value")
    sample = collect_rows(sample_rows(df, 300, seed=1))
    monkeypatch.setattr(sampling, "_contenders", lambda input_df, *_: input_df)
    assert_same_rows(sample, collect_rows(sample_rows(df, 300, seed=1)))
    assert sum(1 for (value,) in sample if value and value < 0) == pytest.approx(
        100, abs=30
    )


def test_imputed_ratings_follow_department_distribution(any_spark):
    distributions = {
        "Sales": {"Good": 70, "Excellent": 2, "good": 1, "": 27},
        "Plant": {"Satisfactory": 1},
    }
    rated = [
        employee(department=department, performance_rating=rating)
        for department, rating_counts in distributions.items()
        for rating in Counter(rating_counts).elements()
    ]
    missing_counts = {"Sales": 4_000, "Plant": 5, "Unrated": 2, None: 3}
    unrated = [
        employee("PENDING", department=department, performance_rating=None)
        for department in Counter(missing_counts).elements()
    ]
    raw_df = frame(
        any_spark, "employees_raw", [*rated, *unrated, employee(department=None)]
    )

    imputed_counts = Counter(
        (department, rating)
        for _, department, rating in collect_rows(sample_missing_ratings(raw_df))
    )
    assert imputed_counts.total() == len(unrated)
    assert imputed_counts == Counter(
        row[1:] for row in collect_rows(sample_missing_ratings(raw_df.repartition(3)))
    )
    assert (
        imputed_counts.pop(("Unrated", None)),
        imputed_counts.pop((None, None)),
    ) == (2, 3)
    for department, rating_counts in distributions.items():
        for rating, count in rating_counts.items():
            p = count / sum(rating_counts.values())
            n = missing_counts[department]
            stddev = math.sqrt(n * p * (1 - p))
            assert imputed_counts.pop((department, rating)) == pytest.approx(
                n * p, abs=4 * stddev
            )
    assert not imputed_counts


def test_exploration_logs_readable_summary(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "snapmart"):
        summary = explore_raw_snapshot(spark, folder).first()
    assert f"{summary.total_records:,} rows and 15 columns" in caplog.text
    assert "salary decimal(10,2)" in caplog.text
    assert caplog.text.count("Preview: ") == min(summary.total_records, 3)
