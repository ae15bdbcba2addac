"""Recommendations identify the segments where the test data contains injected anomalies."""

import pytest

from snapmart.jobs.dashboards import dashboard_recommendations
from snapmart.plans.recommendations import NO_ACTION, NO_FINDING
from tests.support.tables import DIMENSIONS, make_fact, write_tables


def test_each_topic_identifies_its_anomalous_segment(any_spark, tmp_path):
    groups = [
        (100, {}),
        (20, {"work_mode_key": 3, "status_key": 2}),
        (20, {"work_mode_key": 3}),
        (30, {"location_key": 3, "salary": 25_000}),
        (25, {"department_key": 2, "performance_rating_key": 4, "hire_date_key": 2}),
        # Worst possible rates, but the segment is too small to be reported.
        (
            2,
            dict(
                department_key=3,
                performance_rating_key=4,
                work_mode_key=2,
                status_key=2,
            ),
        ),
        # Orphan foreign keys do not map to any segment.
        (
            3,
            {
                "department_key": 99,
                "location_key": 99,
                "hire_date_key": 99,
                "salary": -1,
            },
        ),
    ]
    facts = [
        make_fact(f"E{group_index}-{i}", **{"performance_rating_key": 2} | overrides)
        for group_index, (size, overrides) in enumerate(groups)
        for i in range(size)
    ]
    source = write_tables(tmp_path, mart_fact=facts, **DIMENSIONS)
    rows_by_topic = {
        row.topic: row for row in dashboard_recommendations(any_spark, source).collect()
    }

    mean_salary = (167 * 50_000 + 30 * 25_000) / 197
    expected = {
        "retention": ("On-site Junior", 40, 50, 11),
        "compensation": ("Sudmark", 30, 100 * 25_000 / mean_salary, 100),
        "performance": ("Plant", 25, 100, 13.5),
        "hiring": ("Q1", 172, 100 * 172 / 197, 25),
    }
    assert rows_by_topic.keys() == expected.keys()
    for topic, row in rows_by_topic.items():
        actual = (row.segment, row.employees, row.segment_pct, row.benchmark_pct)
        assert actual == pytest.approx(expected[topic])
        assert row.segment in row.recommendation
        assert f"{row.segment_pct:.1f}%" in row.finding


def test_empty_mart_returns_four_topics_without_recommendations(spark, empty_dir):
    rows = dashboard_recommendations(spark, empty_dir).collect()
    assert sorted(row.finding_no for row in rows) == [1, 2, 3, 4]
    assert {(row.finding, row.recommendation) for row in rows} == {
        (NO_FINDING, NO_ACTION)
    }
