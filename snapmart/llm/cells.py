"""Partition a corpus so that every similar pair is co-located in a task of bounded size.

Documents that share a signature are assigned to the *cell* (candidate block) of the one with the
lowest ``point`` id. Every similar pair therefore shares a cell, and a document is in few cells or
none. Each cell is hash-partitioned into *tiles* of bounded size. In a tile, a member may be
indexed, may probe the index, or both.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.components import relabel
from snapmart.operators.joins import find_hot_keys, lookup
from snapmart.operators.sizing import SizedFrame, materialize

# A hash of the text distinguishes rows that share an id.
ROW_KEY_COLUMNS = ["doc_id", "text_key"]
TILE_ROLE_COLUMNS = ["tile", "label", "probes", "indexed"]

# Minimum and maximum number of documents in a full tile, regardless of document length.
_TILE_DOCUMENT_BOUNDS = (8, 2048)


def build_cells(documents_df: DataFrame, tile_shingles: int) -> SizedFrame:
    """Return a row per ``cell`` and ``point``, with its ``load`` and the cell's ``tiles`` count."""
    min_docs, max_docs = _TILE_DOCUMENT_BOUNDS
    load = F.expr(
        f"least(greatest(n_shingles / {tile_shingles}, 1 / {max_docs}), 1 / {min_docs})"
    )
    points_df = documents_df.select(
        "point", *ROW_KEY_COLUMNS, "n_shingles", load.alias("load")
    )
    memberships = materialize(_assign_cells(documents_df))
    members_df = materialize(lookup(points_df, memberships, ["point"], "inner")).frame
    tile_counts = materialize(
        members_df.groupBy("cell").agg(F.ceil(F.sum("load")).alias("tiles"))
    )
    return materialize(
        lookup(members_df, tile_counts, ["cell"], "inner"),
        in_split_cells="count_if(tiles > 1)",
    )


def deal(members: SizedFrame) -> SizedFrame:
    """Hash-partition cell members into tiles for a self-join within each tile.

    A multi-tile cell is partitioned twice with different seeds. Each tile of the second round
    overlaps many of the first, which connects a near-duplicate cluster of any size at linear cost.
    """
    rounds_df = members.frame.withColumn(
        "deal", F.expr("explode(sequence(1, least(tiles, 2)))")
    )
    tile_id = F.xxhash64("cell", "deal", _hash_bucket("tiles", "deal"))
    return materialize(
        rounds_df.withColumn("tile", tile_id).selectExpr(
            *ROW_KEY_COLUMNS,
            "tile",
            "doc_id AS label",
            "true AS probes",
            "true AS indexed",
        )
    )


def find_unresolved_members(members: SizedFrame, labels: SizedFrame) -> SizedFrame:
    """Return the members of multi-tile cells that still contain several connected components.

    ``label`` is the member's component; ``outsider`` is true unless that is the cell's largest.
    """
    split_df = (
        members.frame.where("tiles > 1")
        .withColumn("label", F.col("doc_id"))
        .drop("tiles")
    )
    split_df = materialize(relabel(split_df, "label", labels)).frame
    largest_components = materialize(
        split_df.groupBy("cell", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.expr("max_by(label, struct(load, label)) AS largest"),
            F.expr("count(*) AS labels"),
        )
        .where("labels > 1")
    )
    unresolved_df = lookup(split_df, largest_components, ["cell"], "inner")
    return materialize(
        unresolved_df.selectExpr(*split_df.columns, "label != largest AS outsider")
    )


def filter_candidates(
    members: DataFrame, shingle_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members from ``find_unresolved_members`` that could match one in another component.

    A shingle found in only one component of a cell adds to the union of a cross-component pair, but
    never to its intersection. This prunes documents that only share a long passage, without
    generating any pairs.
    """
    shingles_df = shingle_sets_df.select(
        "cell", "point", "label", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        shingles_df.groupBy("cell", "shingle")
        .agg(F.expr("min(label) < max(label) AS is_contested"))
        .where("is_contested")
    )
    overlaps = lookup(
        shingles_df, shared_shingles, ["cell", "shingle"], "left_semi"
    ).groupBy("cell", "point")
    members = lookup(members, materialize(overlaps.count()), ["cell", "point"], "inner")
    members = materialize(
        members.withColumn("overlap", F.least("count", "n_shingles"))
    ).frame

    # Upper-bound Jaccard similarity: use minima over all members for outsiders, else over outsiders.
    match_bounds = materialize(
        members.withColumn("outsider", F.expr("explode(array(true, NOT outsider))"))
        .groupBy("cell", "outsider")
        .agg(
            F.expr("min(n_shingles) AS size"),
            F.expr("min(n_shingles - overlap) AS own"),
        )
    )
    min_union_size = F.expr("n_shingles + greatest(own, size - overlap)")
    is_candidate = (
        F.col("overlap") * threshold.denominator >= min_union_size * threshold.numerator
    )
    return materialize(
        lookup(members, match_bounds, ["cell", "outsider"], "inner").where(is_candidate)
    ).frame


def deal_across(members: DataFrame) -> SizedFrame:
    """Build tiles in which each bucket of a cell is indexed and probed by each outsider bucket."""
    tile_counts = materialize(
        members.groupBy("cell")
        .agg(
            F.expr("ceil(sum(load)) AS tiles"),
            F.expr("ceil(sum(IF(outsider, load, 0))) AS outsider_tiles"),
        )
        .where("outsider_tiles > 0")
    )
    joined_df = lookup(members, tile_counts, ["cell"], "inner")
    index_df = joined_df.withColumn(
        "theirs", F.expr("explode(sequence(0, outsider_tiles - 1))")
    )
    index_df = index_df.withColumns(
        {"ours": _hash_bucket("tiles"), "probes": F.lit(False)}
    )
    probe_df = joined_df.where("outsider").withColumn(
        "ours", F.expr("explode(sequence(0, tiles - 1))")
    )
    probe_df = probe_df.withColumns(
        {"theirs": _hash_bucket("outsider_tiles"), "probes": F.lit(True)}
    )
    return materialize(
        index_df.unionByName(probe_df).selectExpr(
            *ROW_KEY_COLUMNS,
            "xxhash64(cell, ours, theirs) AS tile",
            "label",
            "probes",
            "NOT probes AS indexed",
        )
    )


def _assign_cells(documents_df: DataFrame) -> DataFrame:
    """Return ``cell`` and ``point`` pairs. A cell's id is the lowest point sharing a signature."""
    signatures_df = documents_df.select(
        "point", F.explode("signatures").alias("signature")
    )
    min_point = F.min("point").over(Window.partitionBy("signature"))
    is_hot = find_hot_keys(signatures_df, ["signature"])
    if is_hot is None:
        assigned_df = signatures_df.withColumn("cell", min_point)
    else:
        hot_df = signatures_df.where(is_hot)
        hot_key_cells = materialize(
            hot_df.groupBy("signature").agg(F.min("point").alias("cell"))
        )
        assigned_df = signatures_df.where(~is_hot).withColumn("cell", min_point)
        assigned_df = assigned_df.unionByName(
            lookup(hot_df, hot_key_cells, ["signature"], "inner")
        )
    matched_df = assigned_df.where("cell != point")
    return matched_df.select(
        "cell", F.explode(F.array("cell", "point")).alias("point")
    ).distinct()


def _hash_bucket(num_buckets_col: str, *seed_cols: str) -> Column:
    return F.pmod(F.xxhash64("point", *seed_cols), F.col(num_buckets_col))
