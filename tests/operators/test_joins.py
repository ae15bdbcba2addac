"""Tests that broadcast and salted lookups return the same rows as a plain join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.operators.joins import find_hot_keys, lookup, lookup_where
from snapmart.operators.sizing import materialize, measure
from snapmart.operators.sparse import split_by_bloom_filter, sparse_lookup
from snapmart.session import BROADCAST_BYTES_KEY, ROUTING_BYTES_KEY, TASK_ROWS_KEY
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import cramped, get_physical_plan, create_session_with


def make_skewed_df(spark, num_rows=600):
    """Build a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id) END AS key"
    )
    return spark.range(num_rows, numPartitions=8).selectExpr(key_expr)


def make_notes_df(spark):
    rows = [("hot", "a"), ("hot", "b"), ("2", "c"), (None, "d"), ("unused", "e")]
    return spark.createDataFrame(rows, "key string, note string")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how, nulls_match):
    left_df = make_skewed_df(any_spark)
    right_df = make_notes_df(any_spark).toDF("other", "note")
    join_condition = F.expr("key <=> other" if nulls_match else "key = other")
    result = lookup(
        left_df, materialize(make_notes_df(any_spark)), ["key"], how, nulls_match
    )
    assert_same_rows(
        collect_rows(result),
        collect_rows(left_df.join(right_df, join_condition, how).drop("other")),
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_lookup(spark, how, nulls_match):
    def run_join(join_fn, session):
        lookup_table = materialize(make_notes_df(session).where("note != 'b'"))
        return collect_rows(
            join_fn(make_skewed_df(session), lookup_table, ["key"], how, nulls_match)
        )

    assert_same_rows(run_join(sparse_lookup, cramped(spark)), run_join(lookup, spark))


@pytest.mark.parametrize(
    ("limit", "most_candidates"), [(10**6, 5_000 + 950), (0, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_candidates):
    df = create_session_with(spark, {ROUTING_BYTES_KEY: limit}).range(100_000)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, materialize(df.where("id % 20 = 0")), ["id"]
    )
    assert unmatched_df.where("id % 20 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most_candidates


def test_lookup_where_only_matches_rows_satisfying_condition(any_spark):
    df = any_spark.createDataFrame(
        [("2", True), ("2", False), ("2", None)], ["key", "wanted"]
    )
    result = lookup_where(df, "wanted", materialize(make_notes_df(any_spark)), ["key"])
    assert_same_rows(
        collect_rows(result), [("2", True, "c"), ("2", False, None), ("2", None, None)]
    )


def test_hot_key_is_salted_across_partitions(spark):
    settings = {
        BROADCAST_BYTES_KEY: 0,
        TASK_ROWS_KEY: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    session = create_session_with(spark, settings)
    joined_df = lookup(
        make_skewed_df(session, 30_000),
        materialize(make_notes_df(session)),
        ["key"],
        "left_semi",
    )
    partition_sizes = Counter(
        partition
        for key, partition in collect_rows(
            joined_df.select("key", F.spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < 10_000 / 2


def test_keys_that_fit_in_a_task_are_not_hot(spark):
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None


def test_broadcast_depends_on_measured_text_size(spark):
    settings = {BROADCAST_BYTES_KEY: 5_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    session = create_session_with(spark, settings)
    lookup_table = materialize(
        session.range(3).selectExpr("string(id) AS key", "space(2000) AS note")
    )
    df = make_skewed_df(session)
    assert "Broadcast" not in get_physical_plan(lookup(df, lookup_table, ["key"]))
    assert "Broadcast" in get_physical_plan(
        lookup(df, lookup_table.select("key"), ["key"])
    )


def test_large_table_is_not_broadcast_despite_small_size_on_disk(spark):
    session = create_session_with(spark, {BROADCAST_BYTES_KEY: 5_000})
    compressible_df = session.range(100).selectExpr(
        "string(id) AS key", "space(20000) AS note"
    )
    with staged(compressible_df, "test") as staged_df:
        assert "Broadcast" not in get_physical_plan(
            lookup(make_skewed_df(session), measure(staged_df), ["key"])
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_hash_join_requires_partitions_that_fit_in_memory(spark, limit, join):
    settings = {
        BROADCAST_BYTES_KEY: limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        TASK_ROWS_KEY: 8,
    }
    session = create_session_with(spark, settings)
    joined_df = lookup(
        make_skewed_df(session),
        materialize(make_notes_df(session)),
        ["key"],
        "left_anti",
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 399


@pytest.mark.parametrize("gauge", [materialize, measure])
def test_sizing_reports_row_count_text_bytes_and_metrics(spark, gauge):
    table = gauge(make_notes_df(spark), last_note="max(note)")
    assert table.rows == 5
    assert table.text_bytes == {"key": 13, "note": 5}
    assert table.metrics == {"last_note": "e"}
    assert gauge(make_notes_df(spark).where("false")).rows == 0


def test_size_estimate_stays_bounded_across_repeated_self_joins(spark):
    table = materialize(spark.range(3))
    for _ in range(30):
        table = materialize(lookup(table.frame, table, ["id"], "inner"))
    assert sorted(collect_rows(table.frame)) == [(0,), (1,), (2,)]
