"""Reduced-error pruning of binary classification trees."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, substring, when

from labelgrove.operators.tree.nodes import (
    NODE_KEY,
    ROOT_ID,
    counts_by_node,
    with_paths,
)
from labelgrove.plans.lineage import materialize

# A subtree of this height has fewer than 2**17 nodes, which bounds the size of each group passed to a task.
BAND_HEIGHT = 16


def prune_trees(
    nodes: DataFrame, routed: DataFrame, band_height: int = BAND_HEIGHT
) -> DataFrame:
    """Return the pruned node table, with each node's routed row count ``n`` and its ``n_errors`` as a leaf.

    Working bottom-up, a split becomes a leaf unless its pruned subtree makes fewer errors than its own prediction.
    Root splits are never pruned. The trees are divided into bands of ``band_height`` levels; the subtrees of a band
    are pruned in parallel, and each propagates its error count to the band above.
    """
    node_counts = counts_by_node(routed).selectExpr(*NODE_KEY, "counts AS reached")
    nodes = materialize(
        nodes.join(node_counts, list(NODE_KEY), "left").selectExpr(
            *NODE_KEY,
            "feature",
            "category",
            "threshold",
            "prediction",
            "coalesce(reached[0] + reached[1], 0) AS n",
            "coalesce(reached[1 - prediction], 0) AS n_errors",
        )
    )

    def prune_subtree(subtree: pd.DataFrame) -> pd.DataFrame:
        errors = dict(zip(subtree.node_id, subtree.n_errors, strict=True))
        retained_ids = set()
        for node_id in sorted(subtree.node_id[subtree.is_test], key=len, reverse=True):
            child_errors = errors[node_id + "0"] + errors[node_id + "1"]
            if child_errors < errors[node_id]:
                errors[node_id] = child_errors
                retained_ids.add(node_id)
        return subtree.assign(
            n_errors=subtree.node_id.map(errors),
            is_test=subtree.node_id.isin(retained_ids),
        )

    depth = length("node_id") - 1
    unpruned = nodes.selectExpr(*NODE_KEY, "n_errors", "feature IS NOT NULL AS is_test")
    retained_splits = unpruned.where(col("node_id") == ROOT_ID)
    lower_band_roots = unpruned.limit(0)
    for start_depth in reversed(
        range(0, (nodes.agg(F.max(depth)).first()[0] or 0) + 1, band_height)
    ):
        band = unpruned.where(
            depth.between(start_depth, start_depth + band_height - 1)
        ).unionByName(lower_band_roots)
        subtrees = band.groupBy("model_id", substring("node_id", 1, start_depth + 1))
        pruned_band = materialize(
            subtrees.applyInPandas(prune_subtree, unpruned.schema)
        )
        retained_splits = retained_splits.unionByName(
            pruned_band.where(col("is_test") & (depth > 0))
        )
        lower_band_roots = pruned_band.where(depth == start_depth).withColumn(
            "is_test", lit(False)
        )

    flagged = nodes.join(
        retained_splits.select(*NODE_KEY, "is_test"), list(NODE_KEY), "left"
    )
    split_columns = ("feature", "category", "threshold")
    pruned = flagged.withColumns(
        {name: when(col("is_test"), col(name)) for name in split_columns}
    )
    return with_paths(materialize(pruned.drop("is_test"))).drop("path")
