"""Connected components of an edge list, using min-neighbour hooking and graph contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.tasks import Batches, map_batches
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize


def find_connected_components(edges_df: DataFrame) -> SizedFrame:
    """Map each ``node`` of the ``(a, b)`` edges to the smallest id in its connected component.

    The smallest node of a component has no output row; ``relabel`` handles this. Each iteration
    hooks every node to its smallest neighbour and contracts the resulting trees, which at least
    halves the node count every two iterations. High-degree nodes add no extra cost, because their
    edges are aggregated before the shuffle. Once the measured size of the remaining edges fits in
    one task, that task finishes with a local union-find.
    """
    oriented_df = edges_df.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    distinct_edges = materialize(oriented_df.distinct())
    if distinct_edges.fits_task:
        return materialize(
            map_batches(distinct_edges.frame, _union_find, "node long, component long")
        )

    parents_df = distinct_edges.frame.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("component")
    )
    roots = _compress_paths(materialize(parents_df))
    root_labels = find_connected_components(
        relabel(relabel(distinct_edges.frame, "a", roots), "b", roots)
    )
    return materialize(
        relabel(roots.frame, "component", root_labels).unionByName(root_labels.frame)
    )


def relabel(df: DataFrame, column: str, labels: SizedFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, keeping unmatched ids."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    labelled_df = lookup(df, mapping, [column])
    return labelled_df.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _compress_paths(parents: SizedFrame) -> SizedFrame:
    while True:
        previous_df = parents.frame.select(
            "node", "component", F.col("component").alias("before")
        )
        grandparents = materialize(
            relabel(previous_df, "component", parents),
            moved="count_if(component != before)",
        )
        parents = grandparents.select("node", "component")
        if not grandparents.metrics["moved"]:
            return parents


def _union_find(batches: Batches) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            if min_root != max_root:
                parent[max_root] = min_root
    nodes = list(parent)
    columns = {"node": nodes, "component": [find_root(node) for node in nodes]}
    yield pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
    )
