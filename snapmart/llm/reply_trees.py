"""Convert reply trees to conversations using self-joins and native Spark expressions.

Every message points to its parent. Each self-join doubles the distance a pointer covers (pointer
jumping), so a tree of depth d takes log2(d) joins to compute every leaf's path length and score.
The best leaves of each tree are selected, and the same pointers reconstruct their paths.

These joins carry a 64-bit hash in place of a message's role and text. The texts are then read
again and shuffled once, directly to the task that formats their conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.chat_template import format_conversations
from snapmart.llm.columns import null_to_empty
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sparse import sparse_lookup
from snapmart.operators.totals import union_all

_MESSAGE_KEY = ["conv_id", "message_id"]
_CONTENT_KEY = ["conv_id", "content_id"]
_ANCESTOR_KEY = ["conv_id", "ancestor"]
_TURN_KEY = ["conv_id", "turn"]

# Pre-filter the ancestor lookup once at most this fraction of messages has yet to reach a root.
_ACTIVE_FRACTION_THRESHOLD = 0.1


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of every tree, each as one conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch`` (1 is the best), ``leaf_id``, ``path_score`` and the
    columns of ``format_conversations``. A path's score is the mean of its non-null message scores.
    Unscored paths rank last, and ties go to the longer path, then to the smaller leaf id. Trees
    can be any size; only a tree's selected paths must fit in a single task.

    A message whose parent is null or missing is a root. Messages without an id, and those in or
    below a cycle, are excluded. Rows that share an id are deduplicated by keeping the highest
    score, then the highest parent id, then the highest hash of role and text. A null ``conv_id``
    is treated as a regular key, other columns are ignored, and empty input returns no rows.
    """
    if branches < 1:
        raise ValueError("branches must be positive.")
    score = F.col("score").cast("double").alias("score")
    hashed = _with_content_id(
        messages.dropna(subset="message_id"), "message_id", "parent_id", score
    )
    versions = materialize(hashed.drop("role", "text")).frame
    edges = materialize(
        versions.groupBy(*_MESSAGE_KEY)
        .agg(F.max(F.struct("score", "parent_id", "content_id")).alias("version"))
        .select(*_MESSAGE_KEY, "version.*")
    )
    path_nodes = _select_best_paths(edges, branches)
    used_keys = path_nodes.derive(path_nodes.frame.select(*_CONTENT_KEY).distinct())
    all_keys = versions.select(*_CONTENT_KEY).distinct()
    unused_keys = materialize(
        lookup(all_keys, used_keys, _CONTENT_KEY, "left_anti", nulls_match=True)
    )
    return _format_paths(
        path_nodes,
        sparse_lookup(hashed, unused_keys, _CONTENT_KEY, "left_anti", nulls_match=True),
    )


def format_reply_chains(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` like ``format_reply_trees``.

    Every row, including duplicates, is treated as an unscored reply to the previous one. Rows with
    the same turn are ordered by role and text, and null turns sort last.
    """
    hashed = _with_content_id(turns, "turn")
    duplicate_turns = materialize(hashed.groupBy(*_TURN_KEY).count().where("count > 1"))
    # Include role and text in the sort only for rows that share a turn.
    tie_breakers = {
        name: F.when(F.isnotnull("count"), F.col(name)) for name in ("role", "text")
    }
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("role"), null_to_empty("text")
    )
    edges = materialize(
        sparse_lookup(hashed, duplicate_turns, _TURN_KEY, nulls_match=True)
        .withColumns(tie_breakers)
        .select(
            *_CONTENT_KEY,
            F.row_number().over(turn_window).cast("long").alias("message_id"),
        )
        .selectExpr(
            "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
        )
    )
    return _format_paths(_select_best_paths(edges, branches=1), hashed)


def _with_content_id(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    content_id = F.xxhash64(null_to_empty("role"), null_to_empty("text")).alias(
        "content_id"
    )
    return df.select("conv_id", content_id, "role", "text", *extra_cols)


def _select_best_paths(edges: SizedFrame, branches: int) -> SizedFrame:
    """Return a row per ``turn`` of each selected ``branch``, with its message's ``content_id``."""
    pointers = edges.select(*_MESSAGE_KEY, "parent_id", "score")
    paths, jump_tables = _aggregate_root_paths(pointers)
    path_nodes = materialize(
        _expand_paths(_select_best_leaves(paths, pointers, branches), jump_tables)
    ).frame
    content_ids = edges.select(*_MESSAGE_KEY, "content_id")
    return materialize(
        lookup(path_nodes, content_ids, _MESSAGE_KEY, nulls_match=True).drop(
            "message_id"
        )
    )


def _format_paths(path_nodes: SizedFrame, messages: DataFrame) -> DataFrame:
    """Attach role and text to the path nodes and format them as conversations.

    Joining by message would shuffle the texts a second time. Instead, nodes and texts are grouped
    by tree, which also deduplicates rows map-side, and later steps reuse that partitioning.
    """
    combined = union_all(
        [path_nodes.frame, messages.select(*_CONTENT_KEY, "role", "text")]
    )
    members = F.collect_set(F.struct(*combined.drop("conv_id").columns))
    content_window = Window.partitionBy(*_CONTENT_KEY)
    turns = (
        combined.groupBy("conv_id")
        .agg(members.alias("members"))
        .select("conv_id", F.inline("members"))
        .withColumns(
            {name: F.max(name).over(content_window) for name in ("role", "text")}
        )
        .where("turn > 0")
    )
    return format_conversations(
        turns, ["conv_id", "branch"], constants=["leaf_id", "path_score"]
    )


def _aggregate_root_paths(edges: SizedFrame) -> tuple[DataFrame, list[SizedFrame]]:
    """Return each message's root path totals and tables of its ancestors 1, 2, 4, ... levels up."""
    paths = edges.frame.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("ancestor"),
        F.lit(1).cast("long").alias("length"),
        F.isnotnull("score").cast("long").alias("scored"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
    )
    sum_cols = ("length", "scored", "total")
    completed = []
    jump_tables = []
    while True:
        current = materialize(paths, climbing="count(ancestor)")
        completed.append(current.frame.where("ancestor IS NULL"))
        active_count = current.metrics["climbing"]
        # Every join completes at least one path, unless only cycles remain.
        if not active_count or jump_tables and active_count == jump_tables[-1].rows:
            return union_all(completed), jump_tables
        active_paths = current.where("ancestor IS NOT NULL", active_count)
        jump_tables.append(active_paths.select(*_MESSAGE_KEY, "ancestor"))
        ancestors = _build_ancestor_lookup(
            active_paths, edges.derive(union_all([*completed, active_paths.frame]))
        )
        paths = lookup(
            active_paths.frame, ancestors, _ANCESTOR_KEY, nulls_match=True
        ).selectExpr(
            *_MESSAGE_KEY,
            "next_ancestor AS ancestor",
            *(f"{name} + coalesce(next_{name}, 0) AS {name}" for name in sum_cols),
        )


def _build_ancestor_lookup(
    active_paths: SizedFrame, all_paths: SizedFrame
) -> SizedFrame:
    """Build the ancestor lookup table for the next self-join.

    When few paths are active, pre-filter it so that a few deep trees do not cause all the others
    to be reshuffled on every iteration.
    """
    value_cols = all_paths.frame.drop(*_MESSAGE_KEY).columns
    ancestors = all_paths.select(
        "conv_id",
        F.col("message_id").alias("ancestor"),
        *(F.col(name).alias(f"next_{name}") for name in value_cols),
    )
    if active_paths.rows > _ACTIVE_FRACTION_THRESHOLD * all_paths.rows:
        return ancestors
    active_keys = active_paths.derive(
        active_paths.frame.select(*_ANCESTOR_KEY).distinct()
    )
    return materialize(
        sparse_lookup(
            ancestors.frame, active_keys, _ANCESTOR_KEY, "left_semi", nulls_match=True
        )
    )


def _select_best_leaves(
    paths: DataFrame, edges: SizedFrame, branches: int
) -> DataFrame:
    parents = edges.frame.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = lookup(
        paths, edges.derive(parents), _MESSAGE_KEY, "left_anti", nulls_match=True
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc_nulls_last("path_score"), F.desc("length"), "message_id"
    )
    return (
        leaves.withColumn("path_score", F.try_divide("total", "scored"))
        .withColumn("branch", F.row_number().over(rank_window))
        .where(F.col("branch") <= branches)
        .selectExpr(
            *_MESSAGE_KEY,
            "branch",
            "message_id AS leaf_id",
            "path_score",
            "length AS turn",
        )
    )


def _expand_paths(path_nodes: DataFrame, jump_tables: list[SizedFrame]) -> DataFrame:
    """Add the ancestors of the leaves, longest jump first, so that the rows double each time."""
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node = F.struct("message_id", "turn")
        ancestor = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("turn") - 2**level).alias("turn"),
        )
        if not jump_table.fits_broadcast:
            # A shuffled lookup scans its input twice, the first time to detect skewed keys.
            path_nodes = materialize(path_nodes).frame
        path_nodes = (
            lookup(path_nodes, jump_table, _MESSAGE_KEY, nulls_match=True)
            .select(
                "conv_id",
                "branch",
                "leaf_id",
                "path_score",
                F.inline(F.array(node, ancestor)),
            )
            .where(F.isnotnull("message_id"))
        )
    return path_nodes
