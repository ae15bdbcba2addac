"""Mix sources to target weights with Sainte-Lague apportionment, using native Spark expressions.

1. Convert the weights to a target word count for each source.
2. Divide the mixture into equal-sized blocks (the apportionment seats). A source's k-th block has
   the quotient target / (2k - 1). The blocks with the highest quotients are selected and assigned
   to shards in that order, so each shard gets a whole number of blocks per source and rounding
   error does not accumulate.
3. Concatenate each source's documents in a seeded order, repeating them if needed, and split them
   into blocks. These blocks fill the source's shard quotas in order.

The documents are shuffled once, by ranges of the seeded order with similar row counts, so a source
of any size is distributed evenly across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.columns import (
    INPUT_ROW,
    WORD_PATTERN,
    pack_input_row,
    unpack_input_row,
    words,
)
from snapmart.operators.joins import lookup
from snapmart.operators.running import with_row_number, running_totals
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.session import get_shuffle_partitions

# Minimum number of blocks per shard and per average source, to keep rounding error negligible.
_RESOLUTION = 1024
_BIDS_PER_PAGE = 4096
_RANGES_PER_SHUFFLE_PARTITION = 64


@dataclass(frozen=True)
class SourceMixture:
    """A weighted mixture of sources. ``seats`` maps each allocated source block to its shard."""

    block_words: int
    seats: SizedFrame
    _placed: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return _compute_shard_quotas(self.seats)

    def selection(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target`` and words ``taken``."""
        return unpack_input_row(self._placed, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of an input row, with a zero-based ``repeat`` index.

        If a source's last block ends inside a document, its ``text`` is truncated after the last
        sampled word and ``is_cut`` is true.
        """
        return unpack_input_row(self._copies(), "text", "repeat", "is_cut")

    def sharded_documents(self) -> DataFrame:
        """Return ``documents`` with the ``shard`` of the block in which each document starts."""
        block = F.expr(f"(position + repeat * source_size) div {self.block_words}")
        copies = self._copies().withColumn("block", block)
        sharded = lookup(
            copies, self.seats, ["source", "block"], "inner", nulls_match=True
        )
        return unpack_input_row(sharded, "text", "repeat", "is_cut", "shard")

    def _copies(self) -> DataFrame:
        repeats = F.sequence(F.lit(0), F.expr("(taken - 1) div size"))
        copies = self._placed.where("taken > 0").withColumn(
            "repeat", F.explode(repeats)
        )
        remaining_words = F.expr("taken - repeat * size")
        text = F.col(INPUT_ROW)["text"]
        spaced_words = F.regexp_extract_all(text, F.lit(rf"\G\s*{WORD_PATTERN}"), 0)
        truncated = F.array_join(
            F.slice(spaced_words, 1, remaining_words.cast("int")), ""
        )
        is_cut = remaining_words < F.col("size")
        return copies.withColumns(
            {"text": F.when(is_cut, truncated).otherwise(text), "is_cut": is_cut}
        )


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of ``text``. Null text counts as 0."""
    return docs.withColumn("size", F.size(words("text")).cast("long"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign a ``weight`` per ``source`` by repeating ``cycle`` in code-point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    cycle_index = (F.col("number") - 1) % len(cycle)
    return with_row_number(sources, [F.asc_nulls_last("source")], "number").select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_repeats: int = 3,
    shard_words: int = 2**24,
    seed: int = 0,
) -> SourceMixture:
    """Mix ``docs`` (``doc_id``, ``source``, ``size``) by ``weights`` (``source``, ``weight``).

    ``total_words`` is split across the sources and defaults to the corpus size. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources by weight. A source's sampled word count is within about half a block of its target.
    The result depends on the seed, but not on input order or partitioning.

    Null is treated as a regular source, and quotient ties go to the source that sorts first.
    Sources without a positive weight and rows with a null or zero size are not sampled. Rows with
    duplicate or null ids are counted separately. Empty input produces an empty mixture, and output
    columns overwrite input columns of the same name.
    """
    if max_repeats < 1 or shard_words < 1 or (total_words or 0) < 0:
        raise ValueError(
            "max_repeats and shard_words must be positive, total_words not negative."
        )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    rows = _assign_random_ranges(
        pack_input_row(docs, "doc_id", "source", size.alias("size")), seed
    )
    range_sizes = materialize(
        rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )

    source_sizes = range_sizes.frame.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_word_targets(source_sizes, weights, total_words, max_repeats)
    mean_target = (targets.metrics["words"] or 0) / max(targets.rows, 1)
    block_words = max(1, round(min(mean_target, shard_words)) // _RESOLUTION)
    assignments = apportion_blocks(
        _compute_votes(targets, block_words), shard_words // block_words
    )

    allocations = (
        _compute_shard_quotas(assignments)
        .groupBy("source")
        .agg((F.sum("blocks") * block_words).alias("granted"))
    )
    sources = lookup(
        targets.frame, materialize(allocations), ["source"], nulls_match=True
    )
    sources = sources.selectExpr(
        "source",
        "source_size",
        "target",
        "least(coalesce(granted, 0), most) AS granted",
    )
    return SourceMixture(
        block_words, assignments, _place(rows, range_sizes, materialize(sources))
    )


def apportion_blocks(votes: DataFrame, blocks_per_shard: int) -> SizedFrame:
    """Allocate blocks by highest quotient and return their ``source``, ``block`` and ``shard``.

    The input has one row per ``source``, with ``votes`` (its ideal fractional block count) and
    ``most_blocks`` (the maximum number of blocks it can fill).
    """
    sources = materialize(votes.where("votes > 0"), house="round(sum(votes))")
    total_blocks = int(sources.metrics["house"] or 0)
    # Upper bound: a source never gets more than its share of (total blocks + number of sources).
    max_candidates = f"least(most_blocks, ceil(votes * {1 + sources.rows / max(total_blocks, 1)}D) + 1)"
    page_end = f"least(page + {_BIDS_PER_PAGE}, bids) - 1"
    candidates = (
        sources.frame.withColumn("bids", F.expr(max_candidates))
        .withColumn("page", F.expr(f"explode(sequence(0, bids - 1, {_BIDS_PER_PAGE}))"))
        .repartition(get_shuffle_partitions(votes.sparkSession), "source", "page")
        .withColumn("block", F.expr(f"explode(sequence(page, {page_end}))"))
        .selectExpr("source", "block", "votes / (2 * block + 1) AS quotient")
    )
    by_quotient = [F.desc("quotient"), F.asc_nulls_last("source")]
    ranked = running_totals(materialize(candidates), by_quotient, {"seats": "1"})
    return materialize(
        ranked.where(F.col("seats_before") < total_blocks).selectExpr(
            "source", "block", f"seats_before div {blocks_per_shard} AS shard"
        )
    )


def _assign_random_ranges(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a seeded sort key within each source, and ``range``, that key's bucket id."""
    counts = materialize(rows.groupBy("source").count(), documents="sum(count)")
    target_ranges = _RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    range_count_sql = (
        f"ceil(count * {target_ranges / (counts.metrics['documents'] or 1)}D)"
    )
    layout = running_totals(counts, ["source"], {"ranges": range_count_sql}).selectExpr(
        "source", "ranges_before", f"{2**62} div {range_count_sql} + 1 AS width"
    )
    return (
        lookup(rows, materialize(layout), ["source"], "inner", nulls_match=True)
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 2)
        )
        .withColumn("range", F.expr("ranges_before + draw div width"))
        .drop("ranges_before", "width")
    )


def _compute_word_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    total_words: int | None,
    max_repeats: int,
) -> SizedFrame:
    """Split ``total_words`` across sources by weight, subject to their caps (water-filling)."""
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    source_weights = materialize(
        weights.where("weight > 0").groupBy("source").agg(weight)
    )
    sources = lookup(source_sizes, source_weights, ["source"], nulls_match=True).fillna(
        {"weight": 0.0}
    )
    sources = materialize(
        sources.withColumn(
            "most", F.expr(f"IF(weight > 0, source_size * {max_repeats}, 0)")
        ),
        words="sum(source_size)",
    )
    if total_words is None:
        total_words = sources.metrics["words"] or 0

    # Sources reach their caps in this order. Fixing one at its cap raises the words-per-weight rate
    # for the rest if and only if it is saturated at that rate, so the maximum is the final rate.
    cap_order = [F.try_divide("most", "weight"), "source"]
    cumulative = running_totals(
        sources, cap_order, {"most": "most", "weight": "weight"}
    )
    rate_sql = f"try_divide({total_words} - most_before, weight_total - weight_before)"
    words_per_weight = cumulative.selectExpr(f"max({rate_sql})").first()[0] or 0.0
    target = F.least(F.col("most").cast("double"), F.col("weight") * words_per_weight)
    return materialize(sources.frame.withColumn("target", target), words="sum(target)")


def _compute_votes(targets: SizedFrame, block_words: int) -> DataFrame:
    """Convert word targets to blocks, rounding capped sources up so tiny ones are still sampled."""
    max_blocks_sql = f"ceil(most / {block_words})"
    return targets.frame.selectExpr(
        "source",
        f"IF(target < most, target / {block_words}, {max_blocks_sql}) AS votes",
        f"{max_blocks_sql} AS most_blocks",
    )


def _compute_shard_quotas(assignments: SizedFrame) -> DataFrame:
    return assignments.frame.groupBy("shard", "source").agg(
        F.count("*").alias("blocks")
    )


def _place(rows: DataFrame, range_sizes: SizedFrame, sources: SizedFrame) -> DataFrame:
    """Add each row's word offset in its source (``position``) and words sampled (``taken``)."""
    input_columns = rows.schema[INPUT_ROW].dataType.names
    tiebreakers = [F.col(INPUT_ROW)["text"]] if "text" in input_columns else []
    range_window = Window.partitionBy("range").orderBy("draw", "doc_id", *tiebreakers)
    running_size = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_pass_words = "granted div source_size * size"
    partial_pass_words = "least(size, greatest(granted % source_size - position, 0))"
    range_offsets = running_totals(
        range_sizes, ["range"], {"words": "words"}, ["source"]
    )
    range_offsets = materialize(range_offsets.select("range", "words_before"))
    with_offsets = lookup(
        rows.withColumn("up_to_here", running_size), range_offsets, ["range"]
    )
    return (
        lookup(with_offsets, sources, ["source"], nulls_match=True)
        .withColumn("position", F.expr("words_before + up_to_here - size"))
        .withColumn(
            "taken",
            F.expr(f"IF(size = 0, 0, {full_pass_words} + {partial_pass_words})"),
        )
    )
