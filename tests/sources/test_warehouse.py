"""Tests that warehouse releases are published atomically."""

from pathlib import Path

import pytest

from snapmart import schemas
from snapmart.errors import MissingInputError, PublishConflictError
from snapmart.files import staged
from snapmart.sources import catalog
from snapmart.sources.tables import open_tables
from snapmart.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, root):
    """Create a warehouse with a three-row ``numbers`` table."""
    warehouse = Warehouse(spark, root)
    with warehouse.draft() as draft:
        draft.write("numbers", spark.range(3), "The employer's numbers.")
    return warehouse


def test_draft_is_not_visible_until_published(spark, warehouse):
    snapshot_df = warehouse.current().read("numbers")
    with warehouse.draft() as draft:
        assert draft.write("numbers", spark.range(5)).count() == 5
        assert warehouse.current().read("numbers").count() == 3
    assert warehouse.current().read("numbers").count() == 5
    assert snapshot_df.count() == 3


def test_failed_draft_cleans_up_only_its_own_files(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.draft() as draft:
        draft.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert warehouse.current().number == 1
    remaining_folders = [
        str(folder) for folder in Path(warehouse.root, "tables/numbers").iterdir()
    ]
    assert remaining_folders == warehouse.current().folders("numbers")


def test_concurrent_drafts_on_different_tables_both_publish(spark, warehouse):
    with warehouse.draft() as slow_draft, warehouse.draft() as fast_draft:
        slow_draft.write("slow", spark.range(1))
        fast_draft.write("fast", spark.range(1))
        fast_draft.drop("numbers")
    assert set(warehouse.current().tables) == {"slow", "fast"}


def test_concurrent_drafts_on_same_table_conflict_on_second_publish(spark, warehouse):
    with pytest.raises(
        PublishConflictError
    ), warehouse.draft() as slow_draft, warehouse.draft() as fast_draft:
        slow_draft.append("numbers", spark.range(10))
        fast_draft.append("numbers", spark.range(1))
    assert warehouse.current().read("numbers").count() == 4


def test_current_returns_latest_release(warehouse):
    for release_number in range(2, 19):
        warehouse.ensure(f"table_{release_number}", schemas.LANDING)
        assert warehouse.current().number == release_number


def test_appends_are_compacted_and_old_folders_superseded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("snapmart.sources.warehouse.APPENDS_PER_FOLDER", 3)
    for row_id in range(3, 7):
        base_folder, *append_folders = warehouse.current().folders("numbers")
        with warehouse.draft() as draft:
            assert draft.append("numbers", spark.range(row_id, row_id + 1)).count() == 1

    release = warehouse.current()
    assert sorted(row.id for row in release.read("numbers").collect()) == [*range(7)]
    assert (len(release.folders("numbers")), release.folders("numbers")[0]) == (
        3,
        base_folder,
    )
    assert warehouse.superseded_folders(keep_releases=1) == sorted(append_folders)
    assert warehouse.superseded_folders(keep_releases=2) == []


def test_missing_table_raises_error_with_table_name(spark, warehouse, tmp_path):
    for location in (warehouse.root, str(tmp_path / "nowhere")):
        with pytest.raises(MissingInputError, match="employees_raw"):
            open_tables(spark, location).read("employees_raw")


def test_views_are_pinned_to_registered_release_and_include_comments(spark, warehouse):
    warehouse.ensure("employees_raw", schemas.LANDING)
    catalog.register_views(warehouse.current(), "people")
    with warehouse.draft() as draft:
        draft.append("numbers", spark.range(1))
    assert spark.table("people.numbers").count() == 3

    catalog.register_views(warehouse.current(), "people")
    assert spark.table("people.numbers").count() == 4
    assert spark.table("people.employees_raw").count() == 0
    assert (
        spark.catalog.getTable("people.numbers").description
        == "The employer's numbers."
    )
    comments = {
        c.name: c.description for c in spark.catalog.listColumns("people.employees_raw")
    }
    assert comments["salary"] == "Yearly pay."


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3, numPartitions=1), "test") as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()
