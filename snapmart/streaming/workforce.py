"""Stateful streaming job that incrementally maintains headcount and payroll.

Spark's keyed state stores each employee's contribution to the totals. It is seeded once from the
snapshot, which acts as the oldest version of every employee. Each later micro-batch reads only its
changes and the state of the affected employees, and applies the deltas to the totals.

Employees are hashed into small buckets that share a state entry, to amortize Python call overhead.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapmart import rules, table_names
from snapmart.plans.mart import PAYROLL_TYPE
from snapmart.shipping import ship_library
from snapmart.sources.tables import TableFolder, read_landing
from snapmart.sources.warehouse import DraftRelease, Warehouse
from snapmart.streaming.runner import MAX_BYTES_PER_BATCH, run_stream

_GROUP_KEYS = ["department", "status"]
_VERSION_COLUMNS = ["changed_at", "change_id"]
_SNAPSHOT_VERSION = -(2**63)
_EMPLOYEES_PER_BUCKET, _FEWEST_BUCKETS = 128, 256
_DELTA_SCHEMA = "department string, status string, headcount long, cents long"
_STATE_LAYOUT_NAME = "workforce_state"


@dataclass(frozen=True)
class StateLayout:
    """The state bucket count, derived from the snapshot size and fixed for the stream's life."""

    buckets: int


def stream_current_workforce(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain headcount and payroll per department and status as changes arrive.

    An employee's latest change replaces all of their snapshot rows. Stale, out-of-order changes
    are ignored. Payroll includes only valid salaries.
    """
    tables = TableFolder(spark, source)
    target = Warehouse.at(spark, warehouse)
    feed_df = tables.stream(table_names.CHANGES, MAX_BYTES_PER_BATCH).where(
        "employee_id IS NOT NULL"
    )
    changes_df = _to_contributions(
        feed_df, "unix_micros(changed_at)", "change_id", "IF(is_deleted, 0L, 1L)"
    )

    if not target.current().has(table_names.STARTING_POSITIONS):
        # Copy the snapshot so that a later snapshot's files are not ingested as extra employees.
        with target.draft() as draft:
            snapshot_df = _to_contributions(
                read_landing(tables), f"{_SNAPSHOT_VERSION}L", "0L", "1L"
            )
            num_employees = draft.write(
                table_names.STARTING_POSITIONS, snapshot_df
            ).count()
            num_buckets = max(num_employees // _EMPLOYEES_PER_BUCKET, _FEWEST_BUCKETS)
            draft.report(_STATE_LAYOUT_NAME, StateLayout(num_buckets))
            draft.create(
                table_names.CURRENT_WORKFORCE,
                _sum_contributions(_convert_cents_to_payroll(snapshot_df)).schema,
            )
    start_release = target.current()
    (seed_folder,) = start_release.folders(table_names.STARTING_POSITIONS)
    seed_df = spark.readStream.schema(
        start_release.schema(table_names.STARTING_POSITIONS)
    ).parquet(seed_folder)

    deltas_df = _compute_deltas(
        seed_df.unionByName(changes_df),
        StateLayout(**start_release.reports[_STATE_LAYOUT_NAME]),
    )
    release = run_stream(
        "stream_current_workforce", deltas_df, target, _apply_deltas, every
    )
    return release.read(table_names.CURRENT_WORKFORCE)


def _to_contributions(
    df: DataFrame, changed_at_expr: str, change_id_expr: str, headcount_expr: str
) -> DataFrame:
    """Select each row's contribution and version. Null IDs get a key that no change can match."""
    return df.selectExpr(
        "coalesce('id ' || employee_id, 'none') AS employee",
        f"{changed_at_expr} AS changed_at",
        f"{change_id_expr} AS change_id",
        *_GROUP_KEYS,
        f"{headcount_expr} AS headcount",
        f"{headcount_expr} * IF({rules.VALID_SALARY}, bigint(salary * 100), 0) AS cents",
    )


def _compute_deltas(contributions_df: DataFrame, layout: StateLayout) -> DataFrame:
    ship_library(contributions_df.sparkSession)
    return (
        contributions_df.mapInArrow(_preaggregate_batches, contributions_df.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("employee"), layout.buckets))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            _DELTA_SCHEMA,
            "employees string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each employee's snapshot rows and keep only their latest change before the shuffle."""
    for table in map(pa.table, batches):
        is_change = pc.field("changed_at") != _SNAPSHOT_VERSION
        snapshot_groups = table.filter(~is_change).group_by(
            ["employee", *_VERSION_COLUMNS, *_GROUP_KEYS]
        )
        totals = snapshot_groups.aggregate([("headcount", "sum"), ("cents", "sum")])
        yield from totals.rename_columns(table.column_names).cast(
            table.schema
        ).to_batches()

        changes = table.filter(is_change).sort_by(
            [(name, "descending") for name in _VERSION_COLUMNS]
        )
        latest_indices = pc.index_in(changes["employee"].unique(), changes["employee"])
        yield from changes.take(latest_indices).to_batches()


def _update_bucket_state(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state from rows in any order, and emit headcount and payroll deltas."""
    employees = json.loads(state.get[0]) if state.exists else {}
    headcount_deltas = Counter()
    payroll_deltas = Counter()

    def accumulate_deltas(contributions: list[list], sign: int) -> None:
        for department, status, headcount, cents in contributions:
            headcount_deltas[department, status] += sign * headcount
            payroll_deltas[department, status] += sign * cents

    for chunk in chunks:
        columns = ("employee", *_VERSION_COLUMNS, *_GROUP_KEYS, "headcount", "cents")
        for employee, changed_at, change_id, *contribution in zip(
            *(chunk[c].tolist() for c in columns)
        ):
            version = [changed_at, change_id]
            stored_version, stored_contributions = employees.get(employee, ([], []))
            if version > stored_version:
                accumulate_deltas(stored_contributions, -1)
                employees[employee] = (version, [contribution])
            elif version == stored_version and changed_at == _SNAPSHOT_VERSION:
                stored_contributions.append(contribution)
            else:
                continue
            accumulate_deltas([contribution], 1)

    state.update((json.dumps(employees),))
    deltas = [
        (*group, headcount_deltas[group], payroll_deltas[group])
        for group in headcount_deltas
    ]
    if deltas:
        yield pd.DataFrame(deltas, columns=[*_GROUP_KEYS, "headcount", "cents"])


def _apply_deltas(draft: DraftRelease, differences: DataFrame) -> None:
    combined_df = draft.read(table_names.CURRENT_WORKFORCE).unionByName(
        _convert_cents_to_payroll(differences)
    )
    draft.write(table_names.CURRENT_WORKFORCE, _sum_contributions(combined_df))


def _convert_cents_to_payroll(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_GROUP_KEYS, "headcount", "cents * 0.01BD AS payroll")


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    return (
        contributions_df.groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("sum(headcount) AS headcount"),
            F.sum("payroll").cast(PAYROLL_TYPE).alias("payroll"),
        )
        .where("headcount > 0")
    )
