"""Key counting and deduplication. All operators pre-aggregate hot keys before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import find_hot_keys

# Number of sequential IDs that ``count_distinct`` packs into one bigint bitmap.
_KEYS_PER_WORD = 50


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key, including null, with its row count in ``copies``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS copies"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key, including null, with its row count in ``copies``."""
    return count_by_key(df, keys).where("copies > 1")


def count_distinct(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values of a string key.

    Keys that differ only in their last two digits are packed into bitmaps, one bit per key. For
    sequential IDs this cuts memory use by 50x, and shuffle size too if they are stored roughly in
    order. Any other key takes its own row.
    """
    digits_df = df.where(F.isnotnull(key)).selectExpr(
        f"{key} AS _key",
        f"ascii(right({key}, 2)) - ascii('0') AS _tens",
        f"ascii(right({key}, 1)) - ascii('0') AS _ones",
    )
    has_numeric_suffix = (
        "octet_length(_key) > 1 AND _tens BETWEEN 0 AND 9 AND _ones BETWEEN 0 AND 9"
    )
    return (
        digits_df.selectExpr(
            "_key", f"IF({has_numeric_suffix}, 10 * _tens + _ones, NULL) AS _ending"
        )
        .groupBy(
            F.expr("IF(_ending IS NULL, _key, left(_key, length(_key) - 2))"),
            F.expr(f"_ending DIV {_KEYS_PER_WORD}"),
        )
        .agg(
            F.expr(
                f"bit_or(shiftleft(1L, coalesce(_ending % {_KEYS_PER_WORD}, 0))) AS _word"
            )
        )
        .selectExpr(f"coalesce(sum(bit_count(_word)), 0) AS `{output_col}`")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, with an ``is_unique`` flag.

    The other columns are only meaningful when the flag is true. Aggregating rows with string
    columns requires a sort, which is wasted on unique keys, so only hot keys are pre-aggregated
    before the shuffle.
    """

    def reduce_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(key).agg(
            F.expr("sum(copies) AS copies"), F.expr("first(_row) AS _row")
        )

    row_struct = F.struct(*df.drop(key).columns).alias("_row")
    keyed_df = df.where(F.isnotnull(key)).select(
        key, F.expr("1L AS copies"), row_struct
    )
    is_hot = find_hot_keys(keyed_df, [key])
    if is_hot is not None:
        keyed_df = keyed_df.where(~is_hot).unionByName(
            reduce_by_key(keyed_df.where(is_hot))
        )
    return reduce_by_key(keyed_df.repartition(key)).selectExpr(
        key, "copies = 1 AS is_unique", "_row.*"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Spark keeps only the top row per key before shuffling, so hot keys add no extra cost.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = df.withColumn("_place", F.row_number().over(window))
    return ranked_df.where("_place = 1").drop("_place")
