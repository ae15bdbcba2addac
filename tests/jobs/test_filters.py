"""A filtered report equals the same report run on a mart containing only the matching facts."""

import pytest

from snapmart.errors import SnapmartError
from snapmart.jobs import dashboards
from tests.support.awkward import DUPLICATE_MEMBER_KEY, generate_edge_case_tables
from tests.support.compare import assert_matches_statement
from tests.support.tables import write_tables

FILTERS = {
    "country": ["Norland"],
    "hire_year": [2020, 2024],
    "department_name": ["Sales", "Plant"],
}
MATCHING_KEYS = {
    "location_key": (1, 2, DUPLICATE_MEMBER_KEY),
    "hire_date_key": (1, 2, 4, DUPLICATE_MEMBER_KEY),
    "department_key": (1, 2, DUPLICATE_MEMBER_KEY),
}


@pytest.mark.parametrize(
    "report",
    [
        dashboards.headline_kpis,
        dashboards.workforce_by_location,
        dashboards.hiring_split_by_department,
        dashboards.pay_position_by_employee,
    ],
)
def test_filters_apply_to_counts_shares_and_ranks(spark, awkward_dir, tmp_path, report):
    tables = generate_edge_case_tables()
    matching_facts = [
        fact
        for fact in tables.pop("mart_fact")
        if all(fact[key_column] in keys for key_column, keys in MATCHING_KEYS.items())
    ]
    filtered_mart_dir = write_tables(tmp_path, mart_fact=matching_facts, **tables)
    assert_matches_statement(
        report(spark, awkward_dir, FILTERS), report.__name__, filtered_mart_dir
    )


def test_unknown_filter_column_raises(spark, awkward_dir):
    with pytest.raises(SnapmartError, match="region"):
        dashboards.headline_kpis(spark, awkward_dir, {"region": ["North"]})
