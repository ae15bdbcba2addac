from itertools import product

from snapmart.operators.keys import count_distinct, deduplicate_by_key
from tests.support.compare import assert_same_rows, collect_rows


def test_count_distinct_has_no_bitmap_collisions(spark):
    characters = [
        "",
        "0",
        "4",
        "5",
        "9",
        "/",
        ":",
        " ",
        "E",
        "é",
        "٥",
        "\U0001f600",
        "\x00",
    ]
    keys = [
        *map("".join, product(characters, repeat=3)),
        *(f"E{i:010d}" for i in range(1_000)),
    ]
    df = spark.createDataFrame(
        [(key,) for key in [*keys, *keys[::7], None]], "key string"
    )
    assert count_distinct(df, "key", "keys").first()["keys"] == len(set(keys))


def test_count_distinct_returns_zero_for_all_null_keys(spark):
    df = spark.createDataFrame([(None,)], "key string")
    assert count_distinct(df, "key", "keys").first()["keys"] == 0


def test_deduplicate_returns_one_row_per_hot_duplicate_or_unique_key(any_spark):
    rows = [
        *[("hot", "a")] * 300,
        ("twice", "b"),
        ("twice", "b"),
        ("once", None),
        (None, "c"),
    ]
    deduplicated_df = deduplicate_by_key(
        any_spark.createDataFrame(rows, "key string, note string"), "key"
    )
    expected = [("hot", False, "a"), ("twice", False, "b"), ("once", True, None)]
    assert_same_rows(collect_rows(deduplicated_df), expected)
