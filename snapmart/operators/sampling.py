"""Deterministic sampling that depends only on row contents, not on row order or partitioning.

``rand`` returns different values when a table is repartitioned or reloaded. A row hash is stable,
but identical for duplicate rows. Duplicates are therefore counted and indexed first, and each
duplicate's random key also depends on its index.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup
from snapmart.operators.keys import count_by_key
from snapmart.operators.sizing import materialize
from snapmart.session import get_shuffle_partitions, get_task_row_limit

# A row expected to appear _EXPECTED_SIGHTINGS times in the pilot sample is missed (appears fewer
# than _REQUIRED_SIGHTINGS times) with probability below 1e-15.
_EXPECTED_SIGHTINGS, _REQUIRED_SIGHTINGS = 60, 10


def with_random_key(frame: DataFrame, seed: int, name: str) -> DataFrame:
    """Add a reproducible random bigint to every row. Duplicate rows get independent values."""
    spark, columns = frame.sparkSession, frame.columns
    chunk_size = get_task_row_limit(spark)
    counts_df = count_by_key(frame, columns)
    regular_df = counts_df.where(f"copies <= {chunk_size}").selectExpr(
        "*", "0L AS _start"
    )
    # Split heavily duplicated rows into chunks so that multiple tasks can explode them.
    skewed_df = (
        counts_df.where(f"copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(0L, copies - 1, {chunk_size}L)) AS _start")
        .repartition(get_shuffle_partitions(spark), *columns, "_start")
    )
    exploded_df = regular_df.unionByName(skewed_df).selectExpr(
        *columns,
        f"explode(sequence(_start, least(_start + {chunk_size}, copies) - 1)) AS _copy",
    )
    return exploded_df.select(
        *columns, _row_hash([*columns, "_copy"], seed).alias(name)
    )


def sample_rows(frame: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the lowest random keys. Each row hashes to a value u between 0 and 1, and
    its n duplicates get the keys (u + 0) / n, (u + 1) / n and so on. Only keys below a threshold
    are sorted. The threshold allows twenty standard deviations above the required sample size.
    """
    threshold = min(1.0, (size + 20 * math.sqrt(size) + 100) / max(frame.count(), 1))
    normalized_hash = F.shiftrightunsigned(_row_hash(frame.columns, seed), 11) / 2**53
    candidates_df = _contenders(
        frame.withColumn("_lot", normalized_hash), threshold, seed
    )
    return (
        count_by_key(candidates_df, candidates_df.columns)
        .withColumn("_below_cut", F.ceil(F.col("copies") * threshold - F.col("_lot")))
        .where("_below_cut > 0")
        .withColumn("_copy", F.expr("explode(sequence(0, _below_cut - 1))"))
        .orderBy(F.expr("(_lot + _copy) / copies"), *frame.columns)
        .limit(size)
        .select(*frame.columns)
    )


def _contenders(rows: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Filter out most rows whose key cannot fall below the threshold, to avoid shuffling them.

    A row with a high hash only qualifies if it has enough duplicates to show up in a pilot sample.
    """
    fraction = math.sqrt(_EXPECTED_SIGHTINGS * threshold)
    if fraction > 1 / 3:
        return rows
    sample_counts_df = count_by_key(
        rows.select("_lot").sample(fraction, seed), ["_lot"]
    )
    frequent_hashes = materialize(
        sample_counts_df.where(F.col("copies") >= _REQUIRED_SIGHTINGS)
    )
    is_candidate = (F.col("_lot") < fraction) | F.isnotnull("copies")
    return lookup(rows, frequent_hashes, ["_lot"]).where(is_candidate).drop("copies")


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
