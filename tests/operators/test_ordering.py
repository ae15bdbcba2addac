"""Tests for running totals and SCD Type 2 history against pure-Python references."""

import random
from collections import Counter

from pyspark.sql import functions as F

from snapmart.operators.running import with_row_number, running_totals
from snapmart.operators.sizing import materialize
from snapmart.operators.versions import build_scd2_history
from tests.support.compare import assert_same_rows, collect_rows


def test_running_totals_carry_across_partitions(any_spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "a", "b", None]), row_id, rng.randrange(9))
        for row_id in range(120)
    ]
    table = materialize(
        any_spark.createDataFrame(rows, "name string, no int, amount int")
    )

    group_totals, preceding_totals = Counter(), {}
    for name, row_id, amount in reversed(rows):
        preceding_totals[row_id] = group_totals[name]
        group_totals[name] += amount
    result = running_totals(
        table, [F.desc("no")], {"amount": "amount"}, within=["name"]
    )
    assert_same_rows(
        collect_rows(result),
        [(*row, preceding_totals[row[1]], group_totals[row[0]]) for row in rows],
    )


def test_row_number_orders_strings_by_code_point(any_spark):
    labels = ["", " ", "B", "a", "é", "～", "\U0001f600", *map(str, range(20))]
    table = materialize(
        any_spark.createDataFrame([(label,) for label in labels], "label string")
    )
    expected = [
        (label, row_number) for row_number, label in enumerate(sorted(labels), 1)
    ]
    assert_same_rows(collect_rows(with_row_number(table, ["label"], "no")), expected)


def test_scd2_history_matches_change_log_replay(any_spark):
    rng = random.Random(8)
    keys = ["hot"] * 10 + ["busy"] * 5 + ["rare", None]
    change_log = [
        (
            rng.choice(keys),
            rng.randrange(90),
            seq,
            rng.random() < 0.2,
            rng.choice("aab"),
        )
        for seq in range(200)
    ]
    change_log += [("steady", ts, 200 + ts, False, None) for ts in range(150)]
    change_log += [
        ("only deleted", 1, 400, True, None),
        ("once", 1, 401, False, "a"),
        *change_log[:20],
    ]

    expected = []
    for key in {change[0] for change in change_log} - {None}:
        latest_by_ts = {
            ts: change
            for _, ts, _, *change in sorted(row for row in change_log if row[0] == key)
        }
        versions, current = [], None
        for ts, (is_deleted, state) in latest_by_ts.items():
            if current and (is_deleted or state != current[2]):
                current[4], current = ts, None
            if not current and not is_deleted:
                versions.append(current := [key, len(versions) + 1, state, ts, None])
        expected += map(tuple, versions)

    schema = "key string, at int, no int, is_deleted boolean, state string"
    changes_df = any_spark.createDataFrame(change_log, schema)
    result = build_scd2_history(changes_df, "key", "at", "no", "is_deleted", ["state"])
    assert_same_rows(collect_rows(result), expected)
