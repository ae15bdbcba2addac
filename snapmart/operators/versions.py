"""Build a type 2 slowly changing dimension (SCD2) from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.operators.joins import find_hot_keys, lookup
from snapmart.operators.keys import get_latest_per_key
from snapmart.operators.running import assign_slices
from snapmart.operators.sizing import materialize
from snapmart.session import get_shuffle_partitions


def build_scd2_history(
    log_df: DataFrame,
    key: str,
    timestamp: str,
    sequence: str,
    delete_flag: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build one row for each period in which a key's tracked columns were unchanged.

    Returns the key, ``version_no``, the tracked columns, ``valid_from`` and ``valid_to``, which is
    null for the current version. A delete closes a version without opening a new one. Timestamp
    ties are resolved by the highest ``sequence``. Events with a null key are ignored.

    Non-skewed keys need one shuffle. A hot key's history is split into slices, and each slice is
    joined to a small summary of the preceding and following slices.
    """
    events_df = log_df.where(F.isnotnull(key)).select(
        F.col(key).alias("_key"),
        F.col(timestamp).alias("_at"),
        F.col(sequence).alias("_sequence"),
        F.when(~F.col(delete_flag), F.struct(*tracked_columns)).alias("_state"),
    )
    is_hot_key = find_hot_keys(events_df, ["_key"])
    if is_hot_key is None:
        transitions_df = _find_transitions_by_key(events_df)
    else:
        transitions_df = _find_transitions_by_key(
            events_df.where(~is_hot_key)
        ).unionByName(_find_transitions_by_slice(events_df.where(is_hot_key)))
    return transitions_df.where("_state IS NOT NULL").selectExpr(
        f"_key AS {key}",
        "CAST(_versions AS int) AS version_no",
        "_state.*",
        "_at AS valid_from",
        "_next_turn AS valid_to",
    )


def _find_transitions_by_key(events_df: DataFrame) -> DataFrame:
    """Return state transitions with a running version count and the next transition's timestamp."""
    key_window = Window.partitionBy("_key").orderBy("_at", "_sequence")
    return (
        events_df.withColumn("_next_entry", F.lead("_at").over(key_window))
        .where("NOT _at <=> _next_entry")
        .withColumn("_previous", F.lag("_state").over(key_window))
        .where("NOT _state <=> _previous")
        .select(
            "_key",
            "_at",
            "_state",
            F.count("_state").over(_so_far(key_window)).alias("_versions"),
            F.lead("_at").over(key_window).alias("_next_turn"),
        )
    )


def _find_transitions_by_slice(events_df: DataFrame) -> DataFrame:
    """Like ``_find_transitions_by_key``, but windows span only one slice or the slice summaries."""
    spark = events_df.sparkSession
    deduplicated_df = get_latest_per_key(events_df, ["_key", "_at"], ["_sequence"])
    sliced_df = assign_slices(
        deduplicated_df, ["_key", "_at"], get_shuffle_partitions(spark)
    )
    slice_window = Window.partitionBy("_key", "_slice").orderBy("_at")
    # Null for the first event in a slice, which can only be resolved from the slice summary.
    is_transition = F.when(
        F.row_number().over(slice_window) > 1,
        ~F.col("_state").eqNullSafe(F.lag("_state").over(slice_window)),
    )
    flagged_df = sliced_df.withColumn("_turns", is_transition)
    version_count = F.col("_versions_before") + F.count("_state").over(
        _so_far(slice_window)
    )
    return (
        lookup(
            flagged_df,
            materialize(_summarise_slices(flagged_df)),
            ["_key", "_slice"],
            "inner",
        )
        .where("coalesce(_turns, _starts_with_turn)")
        .select(
            "_key",
            "_at",
            "_state",
            version_count.alias("_versions"),
            F.coalesce(F.lead("_at").over(slice_window), "_turn_after").alias(
                "_next_turn"
            ),
        )
    )


def _summarise_slices(flagged_df: DataFrame) -> DataFrame:
    """Return each slice's initial transition flag, prior version count and next transition time."""
    asc_window = Window.partitionBy("_key").orderBy("_slice")
    desc_window = Window.partitionBy("_key").orderBy(F.desc("_slice"))
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    versions_opened = F.expr(
        "_inner_versions + int(_starts_with_turn AND _first_state IS NOT NULL)"
    )
    first_transition_at = F.expr("IF(_starts_with_turn, _first_at, _first_inner_turn)")
    return (
        flagged_df.groupBy("_key", "_slice")
        .agg(
            F.expr("min(_at) AS _first_at"),
            F.expr("min_by(_state, _at) AS _first_state"),
            F.expr("max_by(_state, _at) AS _last_state"),
            F.expr("count_if(_turns AND _state IS NOT NULL) AS _inner_versions"),
            F.expr("min(IF(_turns, _at, NULL)) AS _first_inner_turn"),
        )
        .withColumn("_state_before", F.lag("_last_state").over(asc_window))
        .withColumn("_starts_with_turn", F.expr("NOT _first_state <=> _state_before"))
        .select(
            "_key",
            "_slice",
            "_starts_with_turn",
            F.coalesce(F.sum(versions_opened).over(preceding), F.lit(0)).alias(
                "_versions_before"
            ),
            F.min(first_transition_at).over(following).alias("_turn_after"),
        )
    )


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
