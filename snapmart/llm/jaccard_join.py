"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found with R-trees of count vectors (``count_tree``). A single tree over the
corpus could not be distributed and would prune poorly, so the corpus is first partitioned without
losing any pairs:

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Similar sets share a signature (``signatures``), which assigns them to the same cell (``cells``).
3. Each tile of a cell is self-joined using its own tree. Most cells have a single tile.
4. In a multi-tile cell, documents that are still outside the largest component, and that pass a
   filter on their shared shingle count, probe the trees of all the cell's tiles.

Documents that are already connected are not compared, so no cluster is expanded into all its pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.llm import cells
from snapmart.llm.arrays import split_batches, shingle_sets
from snapmart.llm.cells import TILE_ROLE_COLUMNS, ROW_KEY_COLUMNS
from snapmart.llm.columns import INPUT_ROW, pack_input_row, unpack_input_row
from snapmart.llm.components import find_connected_components, relabel
from snapmart.llm.count_tree import CountTree
from snapmart.llm.signatures import fit_signature_generator
from snapmart.llm.tasks import Batches, map_batches
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sparse import sparse_lookup


def link_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 2**20,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    A document's shingle set holds the 64-bit hashes of the distinct ``shingle_words``-word n-grams
    in its full, ASCII-lowercased text; a shorter text is one shingle. Two documents are linked if
    their exact Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in
    the connected component. ``tile_shingles`` limits task memory and does not affect the result.

    A null or blank text has an empty set and matches nothing. Rows with the same id share a
    component, and rows with a null id have none. Other columns are ignored, and empty input
    produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )

    with staged(
        _compute_signatures(texts_df, shingle_words, threshold_ratio),
        "signed-documents",
    ) as signatures_df:
        distinct_df, edges_df = _deduplicate_shingle_sets(
            signatures_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        members = cells.build_cells(distinct_df, tile_shingles)
        tile_edges_df = _join_tiles(
            texts_df, cells.deal(members), shingle_words, threshold_ratio
        )
        edges_df = materialize(edges_df.union(tile_edges_df)).frame
        labels = find_connected_components(edges_df)
        if (
            members.metrics["in_split_cells"]
            and (unresolved := cells.find_unresolved_members(members, labels)).rows
        ):
            labels = find_connected_components(
                edges_df.union(
                    _join_across_tiles(
                        texts_df, unresolved, shingle_words, threshold_ratio
                    )
                )
            )

        singletons_df = signatures_df.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        return materialize(relabel(singletons_df, "component_id", labels)).frame


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    If several rows share that id, the one with the longest text is kept. Rows with a null id are
    always kept.
    """
    duplicate_ids = materialize(
        link_near_duplicates(docs_df, shingle_words, threshold)
        .groupBy("doc_id", F.expr("doc_id = component_id").alias("leads"))
        .count()
        .where("NOT leads OR leads AND count > 1")
        .drop("count"),
        repeated="count_if(leads)",
    )
    flagged_df = sparse_lookup(
        pack_input_row(docs_df, F.col("doc_id").cast("long")), duplicate_ids, ["doc_id"]
    )
    deduplicated_df = flagged_df.where("leads IS NULL").select(INPUT_ROW)
    if duplicate_ids.metrics["repeated"]:
        row = F.col(INPUT_ROW)
        longest_row = F.max_by(row, F.struct(F.length(row["text"]), row.cast("string")))
        longest_per_id_df = (
            flagged_df.where("leads")
            .groupBy("doc_id")
            .agg(longest_row.alias(INPUT_ROW))
        )
        deduplicated_df = deduplicated_df.union(longest_per_id_df.select(INPUT_ROW))
    return unpack_input_row(deduplicated_df)


def _compute_signatures(
    texts_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, digest and signatures of each row's shingle set.

    ``point`` is a unique row id, which is stable only once the result is stored.
    """
    generator_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        fit_signature_generator(texts_df, shingle_words, threshold)
    )

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY_COLUMNS},
                    "n_shingles": sets.lengths,
                    "digest": [sha256(shingles).digest()[:16] for shingles in sets],
                    "signatures": generator_broadcast.value.sign(sets).as_longs(),
                }
            )

    schema = "doc_id long, text_key long, n_shingles long, digest binary, signatures array<long>"
    return map_batches(texts_df, compute_batch_signatures, schema).withColumn(
        "point", F.monotonically_increasing_id()
    )


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct shingle set, and the edges that connect its duplicates."""
    duplicate_sets = materialize(
        signatures_df.groupBy("digest")
        .agg(
            F.min("point").alias("original"),
            F.min("doc_id").alias("b"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    flagged_df = sparse_lookup(signatures_df, duplicate_sets, ["digest"])
    edges_df = flagged_df.where("doc_id != b").selectExpr("doc_id AS a", "b")
    return flagged_df.where("original IS NULL OR original = point"), edges_df


def _join_across_tiles(
    texts_df: DataFrame, unresolved: SizedFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Find the edges between components of multi-tile cells that the per-tile joins missed."""

    def compute_shingle_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words).as_longs()
            yield batch.drop_columns("text").append_column("shingles", sets)

    members_df = sparse_lookup(texts_df, unresolved, ROW_KEY_COLUMNS, "inner").select(
        "cell", "point", "label", "text"
    )
    schema = "cell long, point long, label long, shingles array<long>"
    with staged(
        map_batches(members_df, compute_shingle_sets, schema), "shingle-sets"
    ) as sets_df:
        candidates = cells.filter_candidates(unresolved.frame, sets_df, threshold)
    return _join_tiles(
        texts_df, cells.deal_across(candidates), shingle_words, threshold
    )


def _join_tiles(
    texts_df: DataFrame, tiles: SizedFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Run an R-tree similarity join within each tile and return the edges between labels."""

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            roles = (batch[name].to_pylist() for name in TILE_ROLE_COLUMNS)
            yield from zip(*roles, shingle_sets(batch["text"], shingle_words))

    def join_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, tile_rows in groupby(iter_rows(batches), key=itemgetter(0)):
            # Duplicate input rows survive the join, so deduplicate to hold one copy in memory.
            distinct_rows = {
                (*roles, shingles.tobytes()): shingles for *roles, shingles in tile_rows
            }
            _, labels, is_probe, is_indexed, _ = zip(*distinct_rows)
            if any(is_indexed):
                tree = CountTree(
                    list(distinct_rows.values()), np.flatnonzero(is_indexed), threshold
                )
                edges += tree.links(np.flatnonzero(is_probe), np.array(labels))
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})

    tile_texts_df = sparse_lookup(texts_df, tiles, ROW_KEY_COLUMNS, "inner").select(
        *TILE_ROLE_COLUMNS, "text"
    )
    partitioned_df = tile_texts_df.repartition("tile").sortWithinPartitions("tile")
    return map_batches(partitioned_df, join_partition, "a long, b long")
