"""Lookup joins that avoid a full shuffle when few rows match.

A table too large to broadcast can still have its keys broadcast as a Bloom filter, at 12 bits per
key. Only rows that pass the filter go through the exact join. The rest are not shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.totals import union_all
from snapmart.session import get_routing_limit

# Split-block Bloom filter, one row per block. A key hashes to one block and sets one bit per word.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 64 * len(_WORD_COLUMNS) // 12
# Includes the block's words, its index and the overhead of a broadcast row.
_BYTES_PER_BLOCK = 96


def sparse_lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Return the same result as ``lookup``, shuffling only the rows that may match.

    For left_semi and left_anti joins, the table must have one row per key. If the table is too
    large to broadcast, left and left_anti joins scan ``rows`` twice.
    """
    if table.fits_broadcast:
        return lookup(rows, table, keys, how, nulls_match)

    # Spark would push a semi or anti join below the filter, so use inner and left joins instead.
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, keys)
    if how == "left_anti":
        flagged_keys = table.select(*keys, F.lit(True).alias("_found"))
        false_positives_df = lookup(
            candidates_df, flagged_keys, keys, "left", nulls_match
        ).where("_found IS NULL")
        return unmatched_df.unionByName(false_positives_df.drop("_found"))
    if how == "left":
        return union_all(
            [unmatched_df, lookup(candidates_df, table, keys, "left", nulls_match)]
        )
    lookup_table = table.select(*keys) if how == "left_semi" else table
    return lookup(candidates_df, lookup_table, keys, "inner", nulls_match)


def split_by_bloom_filter(
    rows: DataFrame, table: SizedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the table's keys.

    The false positive rate is about 0.5%. The filter size is capped at the session's routing limit.
    Beyond that, more keys raise the false positive rate but never cause false negatives.
    """
    required_blocks = math.ceil(table.rows / _KEYS_PER_BLOCK)
    num_blocks = max(
        1,
        min(required_blocks, get_routing_limit(rows.sparkSession) // _BYTES_PER_BLOCK),
    )
    hashes = {
        "_block": F.pmod(F.xxhash64(*keys), num_blocks),
        "_bits": F.xxhash64(F.lit(0), *keys),
    }

    def bit_mask(word_index: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")

    word_aggs = (
        F.bit_or(bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
    )
    bloom_df = materialize(
        table.frame.withColumns(hashes).groupBy("_block").agg(*word_aggs)
    ).frame
    probed_df = rows.withColumns(hashes).join(F.broadcast(bloom_df), "_block", "left")
    bit_checks = (
        F.col(word).bitwiseAND(bit_mask(i)) != 0 for i, word in enumerate(_WORD_COLUMNS)
    )
    might_match = F.coalesce(reduce(and_, bit_checks), F.lit(False))
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)
