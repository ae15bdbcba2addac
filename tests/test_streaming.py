"""Streaming results match batch results regardless of event order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapmart.errors import MissingInputError
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.changes import stream_clean_changes, stream_issue_monitor
from snapmart.streaming.landing import stream_load_csv
from snapmart.streaming.runner import StreamProgress
from snapmart.streaming.workforce import stream_current_workforce
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_statement, collect_rows
from tests.support.tables import (
    make_change_event,
    make_csv_record,
    make_delete_event,
    employee,
    export_records,
    write_csv_files,
    write_tables,
)


def run_until_crash(monkeypatch, stream, *args, after_publishing):
    """Run a stream and fail its next micro-batch just before or just after it is published."""
    original_publish = Warehouse._publish

    def failing_publish(warehouse, draft):
        if after_publishing:
            original_publish(warehouse, draft)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", failing_publish)
        stream(*args)


@pytest.mark.parametrize(
    "stream", [stream_clean_changes, stream_issue_monitor, stream_current_workforce]
)
def test_changes_apply_exactly_once_across_restarts(
    spark, tmp_path, root, monkeypatch, stream
):
    tables = generate_edge_case_tables()
    events = tables["employee_changes"]
    random.Random(6).shuffle(events)
    source = write_tables(tmp_path, employees_raw=tables["employees_raw"])

    write_tables(tmp_path, employee_changes=events[:100])
    stream(spark, source, root)
    write_tables(tmp_path, employee_changes=events[100:250])
    run_until_crash(monkeypatch, stream, spark, source, root, after_publishing=False)
    run_until_crash(monkeypatch, stream, spark, source, root, after_publishing=True)
    write_tables(tmp_path, employee_changes=events[250:] + events[50:200])
    assert_matches_statement(stream(spark, source, root), stream.__name__, source)


@pytest.mark.parametrize("stream", [stream_clean_changes, stream_issue_monitor])
def test_delete_only_batch_adds_no_rows(spark, tmp_path, root, stream):
    source = write_tables(tmp_path, employees_raw=[employee()])
    for event in (make_change_event(1, "A", hour=1), make_delete_event(2, "A", hour=2)):
        write_tables(tmp_path, employee_changes=[event])
        assert_matches_statement(stream(spark, source, root), stream.__name__, source)


def test_late_arriving_update_does_not_undo_delete(any_spark, tmp_path, root):
    snapshot = [
        employee("A"),
        employee("A"),
        employee("B", department="Plant", salary=-1),
    ]
    source = write_tables(tmp_path, employees_raw=snapshot)
    plant_totals = ("Plant", "Active", 1, 0)
    for event, expected in [
        (make_delete_event(2, "A", hour=5), [plant_totals]),
        (make_change_event(1, "A", hour=4), [plant_totals]),
        (
            make_change_event(3, "A", hour=5, salary=70),
            [plant_totals, ("Sales", "Active", 1, 70)],
        ),
    ]:
        write_tables(tmp_path, employee_changes=[event])
        assert (
            sorted(collect_rows(stream_current_workforce(any_spark, source, root)))
            == expected
        )


def test_subsequent_batch_does_not_reread_snapshot(spark, tmp_path, root):
    snapshot = [employee(f"E{i}", salary=1) for i in range(5_000)]
    source = write_tables(tmp_path, employees_raw=snapshot, employee_changes=[])
    totals_df = stream_current_workforce(spark, source, root)
    assert collect_rows(totals_df) == [("Sales", "Active", 5_000, 5_000)]

    # Corrupt the snapshot and the stream's copy of it so that rereading either would fail.
    for table_dir in (
        tmp_path / "employees_raw.parquet",
        Path(root, "tables/starting_positions"),
    ):
        for file in table_dir.rglob("*.parquet"):
            file.write_bytes(b"unreadable")
    write_tables(tmp_path, employee_changes=[make_delete_event(1, "E7", hour=1)])
    totals_df = stream_current_workforce(spark, source, root)
    assert collect_rows(totals_df) == [("Sales", "Active", 4_999, 4_999)]


def test_csv_files_load_exactly_once_across_restarts(
    spark, tmp_path, root, monkeypatch
):
    inbox = tmp_path / "inbox"
    source = write_csv_files(inbox, {})
    assert stream_load_csv(spark, source, root).count() == 0

    multiline = make_csv_record("E1", job_title='"a\nb"')
    # The "E3" record deliberately has too few fields, so its file is rejected.
    write_csv_files(
        inbox, {"first.csv": [multiline], "bad.csv": [make_csv_record("E2"), "E3"]}
    )
    run_until_crash(
        monkeypatch, stream_load_csv, spark, source, root, after_publishing=True
    )
    write_csv_files(inbox, {"same content.csv": [multiline]})

    loaded_rows = stream_load_csv(spark, source, root).collect()
    assert sorted((Path(row.file_name).name, row.job_title) for row in loaded_rows) == [
        ("first.csv", "a\nb"),
        ("same content.csv", "a\nb"),
    ]
    rejected_df = (
        Warehouse(spark, root)
        .current()
        .read("loaded_files")
        .where("status = 'REFUSED'")
    )
    assert [Path(row.file_name).name for row in rejected_df.collect()] == ["bad.csv"]


def test_only_rejected_files_are_reprocessed_on_redelivery(spark, tmp_path, root):
    for files in (
        {"good": [make_csv_record("E1")], "bad": [""]},
        {"good": [make_csv_record("E1")], "bad": [make_csv_record("E2")]},
    ):
        source = write_tables(tmp_path, export_records=export_records(files))
        loaded_df = stream_load_csv(spark, source, root).select(
            "file_name", "employee_id"
        )
    assert sorted(collect_rows(loaded_df)) == [("bad", "E2"), ("good", "E1")]


def test_stream_does_not_resume_without_checkpoint(spark, awkward_dir, root):
    with Warehouse(spark, root).draft() as draft:
        draft.report("stream_issue_monitor", StreamProgress(last_batch=3))
    with pytest.raises(MissingInputError, match="checkpoint"):
        stream_issue_monitor(spark, awkward_dir, root)


def test_running_stream_picks_up_new_files(spark, tmp_path, root):
    inbox = write_csv_files(tmp_path / "inbox", {"first.csv": [make_csv_record("E1")]})
    write_csv_files(tmp_path, {"second.csv": [make_csv_record("E2")]})
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            stream_load_csv, spark, inbox, root, every="200 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "second.csv").rename(Path(inbox, "second.csv"))
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.employee_id for row in future.result().collect()) == ["E1", "E2"]
