"""Joins between a large, possibly skewed table and a computed lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.sizing import SizedFrame
from snapmart.session import get_shuffle_partitions, get_task_row_limit

# Expected sample count for a key at the task row limit. Keys above half this count are hot.
_SAMPLE_ROWS_PER_FULL_TASK = 100


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table of known size, on keys with matching names and types.

    A small table is broadcast to avoid shuffling ``rows``. A large one uses a shuffle join with hot
    keys salted: their rows are spread across all tasks and the matching lookup rows are replicated.
    ``how`` is inner, left, left_semi or left_anti. ``nulls_match`` enables null-safe equality.
    """
    if table.fits_broadcast:
        return _join(rows, F.broadcast(table.frame), keys, how, nulls_match)

    # A hash join avoids sorting the large side, but cannot spill. Without a hint, Spark would
    # rely on compressed file sizes and might still choose a broadcast join.
    lookup_df = table.frame.hint("shuffle_hash" if table.fits_hash_join else "merge")
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return _join(rows, lookup_df, keys, how, nulls_match)

    # Salt by source partition ID, which spreads even identical rows and is stable on task retry.
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _join(salted_df, replicated_df, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def lookup_where(
    rows: DataFrame, condition: str, table: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` for rows matching a SQL condition. Other rows get nulls at no cost."""
    masked_keys = {
        f"_needed_{key}": F.expr(f"IF({condition}, {key}, NULL)") for key in keys
    }
    renamed_table = table.derive(
        table.frame.withColumnsRenamed(dict(zip(keys, masked_keys)))
    )
    return lookup(rows.withColumns(masked_keys), renamed_table, list(masked_keys)).drop(
        *masked_keys
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Keys are counted in a sample, which affects only partitioning and never the result. At most one
    key per shuffle partition is needed, since any further key is smaller than an average partition.
    Only key hashes are collected to the driver, so key length does not matter.
    """
    spark = rows.sparkSession
    fraction = min(1.0, _SAMPLE_ROWS_PER_FULL_TASK / get_task_row_limit(spark))
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .where(F.col("count") > fraction * get_task_row_limit(spark) / 2)
        .orderBy(F.desc("count"))
        .limit(get_shuffle_partitions(spark))
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    join_conditions = [
        F.expr(f"{key} {equality_op} {alias}") for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
