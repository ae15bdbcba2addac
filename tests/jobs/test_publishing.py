"""The dashboard and exploration outputs are published atomically. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from snapmart import documents
from snapmart.jobs.profiling import explore_raw_snapshot
from snapmart.jobs.publishing import publish_dashboard, run_exploration
from snapmart.sections import EXPLORATION
from snapmart.sources.warehouse import Warehouse
from snapmart.statements import statement
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import DIMENSIONS, employee, make_fact, write_tables


def get_expected_rows(section, source_dir):
    """Yield (label, sublabel, remaining columns) for each row of a section's reference SQL."""
    for row in run_sql(statement(section.name), source_dir).to_pylist():
        keys = [*(row.pop(key) for key in section.keys), None, None][:2]
        yield *(None if key is None else str(key) for key in keys), row


def number(value):
    return None if value is None else float(value)


def test_dashboard_document_lists_all_sites_and_survives_failed_publish(
    spark, tmp_path, root, monkeypatch
):
    sites = [
        {"location_key": i, "country": "Norland", "city": f"C{i}"} for i in range(150)
    ]
    facts = [make_fact(f"E{i}", location_key=i) for i in range(150)]
    source = write_tables(
        tmp_path, mart_fact=facts, **DIMENSIONS | {"mart_location": sites}
    )
    publish_dashboard(spark, source, root)

    monkeypatch.setattr(documents, "markdown", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_dashboard(spark, source, root)
    release = Warehouse(spark, root).current()
    text = Path(release.reports["dashboard_points_document"]["path"]).read_text()
    assert release.number == 1
    assert all(f"| Norland | C{i} | 1 |" in text for i in range(150))
    assert "## Hiring: Hires per department" in text and text.count("\n## ") == 15


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_exploration_cells_match_individual_profile_queries(
    spark, request, tables, root
):
    source_dir = request.getfixturevalue(tables)
    expected = [
        (section.name, label, sublabel, measure)
        + ((None, str(value)) if isinstance(value, date) else (number(value), None))
        for section in EXPLORATION
        for label, sublabel, row in get_expected_rows(section, source_dir)
        for measure, value in row.items()
    ]
    cells_df = run_exploration(spark, source_dir, root)
    assert (
        cells_df.columns
        == "section label sublabel measure number_value text_value".split()
    )
    assert_same_rows(
        collect_rows(cells_df.where("section != 'column_types'")), expected
    )
    column_types = collect_rows(cells_df.where("section = 'column_types'"))
    assert len(column_types) == 15
    assert (
        "column_types",
        "salary",
        None,
        "type",
        None,
        "decimal(10,2)",
    ) in column_types

    release = Warehouse(spark, root).current()
    assert (
        release.has("exploration_sample")
        and release.reports["exploration"]["columns"] == 15
    )


def test_exploration_summary_is_saved_regardless_of_logging(spark, tmp_path, root):
    snapshot = [employee(f"E{i}", salary=1_000 * i) for i in range(4)]
    explore_raw_snapshot(spark, write_tables(tmp_path, employees_raw=snapshot), root)
    report = Warehouse(spark, root).current().reports["exploration"]
    assert (report["rows"], report["columns"], len(report["preview"])) == (4, 15, 3)
    assert report["column_types"]["salary"] == "decimal(10,2)"
    assert "Median valid salary: 2,000.00" in report["findings"]
    assert "Salaries of zero or less: 1 (25.00%)" in report["findings"]
