"""Convert reply trees into conversations using only built-in Spark functions.

Pointer jumping doubles the distance to each message's known ancestor with every self-join, so a tree of depth ``d``
takes about ``log2(d)`` joins to score all paths and as many to expand the selected ones. These joins shuffle only
numbers. Texts are joined last and collected in parts of bounded size, so the job tolerates arbitrary skew in tree size
and conversation length.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    struct,
    xxhash64,
)

from labelgrove.errors import LabelgroveError
from labelgrove.llm.columns import range_partition, text_or_empty
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import fits_broadcast
from labelgrove.plans.lineage import restage, stage, stage_result, temporary_work
from labelgrove.plans.ranks import with_row_number

TURNS_PER_PART = 1024
# Columns shared by all parts of a path.
PATH_COLUMNS = ("tree_id", "leaf_id", "rank", "score")

# Up to this rank, Spark applies the per-tree top-k limit within each task, before the shuffle.
_MAX_TOP_K = 1000


def turns_to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into messages for ``select_best_paths``.

    Every row, including duplicates, becomes a reply to the previous one. Null turns sort last, and ties are broken by
    role, then text.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    # Bucket by turn range so that numbering a long conversation is spread across tasks.
    turn_bucket = coalesce(floor(col("turn") / TURNS_PER_PART), lit(2**63 - 1))
    return with_row_number(
        normalized, "message_id", ["turn", "role", "text"], ["conv_id"], turn_bucket
    ).selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages: DataFrame, per_tree: int | None = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the top ``per_tree`` root-to-leaf paths of each tree, or all paths if ``per_tree`` is None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by mean message score, then by length (longest first), then by leaf id. The result has
    ``tree_id``, ``leaf_id``, ``rank``, ``score`` and ``turns`` (roles and texts in root-to-leaf order). Paths longer
    than ``turns_per_part`` messages are split into ``n_parts`` rows, each with a zero-based ``part`` index.

    A message with a null or missing parent is a root. Messages in a cycle and their descendants have no root and are
    dropped. Null roles and texts become empty strings, and null or NaN scores become 0. Null is a valid tree id, and a
    message with a null id has no replies. Duplicate message ids within a tree resolve to the highest-scoring message.
    """
    if turns_per_part < 1:
        raise LabelgroveError("a part of a path needs at least one turn")
    staged_messages = stage(_assign_node_ids(messages))
    with temporary_work():
        nodes = stage(_deduplicate_messages(staged_messages))
        parent_lookup = nodes.filter("message_id IS NOT NULL").selectExpr(
            "tree_id", "message_id AS parent_id", "node AS above"
        )
        with_parent = lookup_join(nodes, parent_lookup, ["tree_id", "parent_id"])
        parents = stage(
            with_parent.selectExpr("node", "above", "1L AS depth", "score AS total")
        )
        can_broadcast = fits_broadcast(parents)
        resolved, jumps = _compute_depths_and_jumps(parents, can_broadcast)

        internal_nodes = (
            parents.filter("above IS NOT NULL").selectExpr("above AS node").distinct()
        )
        leaves = lookup_join(
            resolved,
            internal_nodes,
            ["node"],
            "left_anti",
            can_broadcast,
            match_nulls=False,
        )
        paths = nodes.select("node", "tree_id", "message_id").join(leaves, "node")
        scored = paths.selectExpr(
            "tree_id",
            "message_id AS leaf_id",
            "total / depth AS score",
            "node",
            "depth",
        )
        top_paths = _rank_paths(scored, per_tree).withColumn(
            "n_parts", ceil(col("depth") / turns_per_part)
        )
        path_nodes = stage_result(
            _expand_ancestors(top_paths.drop("tree_id"), jumps, can_broadcast)
        )

    sorted_turns = array_sort(
        collect_list(struct("depth", struct("role", "text").alias("turn")))
    )
    return (
        _join_texts(
            path_nodes, staged_messages.select("node", "tree_id", "role", "text")
        )
        .withColumn("part", floor((col("depth") - 1) / turns_per_part))
        .groupBy(*PATH_COLUMNS, "part", "n_parts")
        .agg(sorted_turns["turn"].alias("turns"))
    )


def _assign_node_ids(messages: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row. The ids depend on partitioning, so materialize the result immediately."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content_columns = (
        score.alias("score"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    key_columns = {
        "content_key": xxhash64("role", "text"),
        "node": monotonically_increasing_id(),
    }
    return messages.select(
        "tree_id", "message_id", "parent_id", *content_columns
    ).withColumns(key_columns)


def _deduplicate_messages(nodes: DataFrame) -> DataFrame:
    """Keep the highest-scoring node per message id, without its text. Ties are broken by content, not row order."""
    sort_key = struct("score", "parent_id", "content_key", "node")
    best = nodes.groupBy("tree_id", "message_id").agg(F.max(sort_key).alias("best"))
    return best.select(
        "tree_id", "message_id", "best.parent_id", "best.score", "best.node"
    )


def _compute_depths_and_jumps(
    parents: DataFrame, can_broadcast: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted node's ``depth`` and ``total`` score, and ancestor jump tables for distances 1, 2, 4, etc.

    Each row aggregates the path segment from its node up to, but excluding, ``above``. A row is resolved and stops
    advancing once ``above`` is null.
    """
    segments = parents
    resolved_batches = []
    jumps = []
    while True:
        resolved_batches.append(segments.filter("above IS NULL"))
        pending = segments.filter("above IS NOT NULL")
        resolved = reduce(DataFrame.union, resolved_batches)
        n_rows, n_pending = segments.agg(count("*"), count("above")).first()
        # Depths are contiguous, so if this iteration resolved no rows, all pending rows lead into a cycle.
        if n_pending in (0, n_rows):
            return resolved, jumps
        jumps.append(pending.select("node", "above"))
        ancestors = resolved.union(pending).toDF(
            "above", "next", "upper_depth", "upper_total"
        )
        segments = stage(
            lookup_join(
                pending, ancestors, ["above"], "inner", can_broadcast, match_nulls=False
            ).selectExpr(
                "node",
                "next AS above",
                "depth + upper_depth AS depth",
                "total + upper_total AS total",
            )
        )


def _rank_paths(paths: DataFrame, per_tree: int | None) -> DataFrame:
    """Return the top paths with their ``rank``, without sorting all paths of a large tree in a single task."""
    sort_keys = ["-round(score, 9)", "-depth", "leaf_id"]
    if per_tree is not None and per_tree <= _MAX_TOP_K:
        window = Window.partitionBy("tree_id").orderBy(*map(expr, sort_keys))
        ranked = paths.withColumn("rank", row_number().over(window))
    else:
        ranked = with_row_number(
            range_partition(paths, ["tree_id", *sort_keys]),
            "rank",
            sort_keys,
            ["tree_id"],
            col("range"),
        )
    top_paths = ranked if per_tree is None else ranked.filter(col("rank") <= per_tree)
    return top_paths.select(*paths.columns, col("rank").cast("bigint"))


def _expand_ancestors(
    leaves: DataFrame, jumps: list[DataFrame], can_broadcast: bool
) -> DataFrame:
    """Expand each leaf into one row for itself and one per ancestor, using binary lifting over the jump tables."""
    path_nodes = staged = leaves
    for power, jump in reversed(list(enumerate(jumps))):
        staged = restage(staged, path_nodes)
        joined = lookup_join(
            staged.filter(col("depth") > 2**power),
            jump,
            ["node"],
            "inner",
            can_broadcast,
            match_nulls=False,
        )
        ancestors = joined.withColumns(
            {"node": col("above"), "depth": col("depth") - 2**power}
        ).drop("above")
        path_nodes = staged.unionByName(ancestors)
    return path_nodes


def _join_texts(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join message texts to path nodes.

    A message can appear on many paths, skewing the join. If ``path_nodes`` is too large to broadcast, the texts of the
    hot keys are broadcast instead.
    """
    if fits_broadcast(path_nodes):
        return texts.join(broadcast(path_nodes), "node")
    return lookup_join(path_nodes, texts, ["node"], "inner", match_nulls=False)
