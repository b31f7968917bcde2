"""Row routing for trees that are too large for a SQL expression, using a few queries regardless of tree depth.

Tasks traverse the trees as arrays. Trees within the broadcast limit are sent to every task. Larger ones are divided
into their *top nodes*, which are sent to every task, and the small subtrees below them, each of which is cogrouped
with its rows in a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL
from labelgrove.operators.tree.nodes import NODE_KEY, ROOT_ID
from labelgrove.plans.joins import unique_column_name, lookup_join
from labelgrove.plans.limits import GROUP_ROWS, fits_broadcast
from labelgrove.plans.lineage import shuffle_partitions, stage

# The top nodes are found by sampling: they include every node with at least this many sampled nodes in its subtree.
_SAMPLED_PER_SUBTREE = 16
_SUBTREE_KEY = ("model_id", "_root")


class _Forest(NamedTuple):
    """A node table as arrays. ``children`` holds the indexes of each node's two children, or -1 if absent."""

    keys: pa.Array
    ends: pa.StructArray
    children: np.ndarray
    features: np.ndarray
    categories: pa.Array
    codes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> _Forest:
        keys = _node_keys(nodes["model_id"], nodes["node_id"])
        categories = nodes["_category"].drop_null().unique()
        children = [
            _index_in(pc.binary_join_element_wise(keys, side, ""), keys)
            for side in "01"
        ]
        return cls(
            keys=keys.combine_chunks(),
            ends=pa.table(
                [nodes["node_id"], nodes["_prediction"]], ["leaf_id", "prediction"]
            )
            .to_struct_array()
            .combine_chunks(),
            children=np.where(
                nodes["_is_test"].to_numpy()[:, None], np.column_stack(children), -1
            ),
            features=nodes["_index"].fill_null(-1).to_numpy(),
            categories=categories,
            codes=_index_in(nodes["_category"], categories, absent=-2),
            thresholds=nodes["_threshold"].cast(pa.float64()).to_numpy(),
        )

    def walk(
        self, start_nodes: np.ndarray, categorical: pa.Array, numeric: pa.Array
    ) -> pa.StructArray:
        """Return each row's ``leaf_id`` and ``prediction``, traversing from its node index in ``start_nodes``."""
        flat = _index_in(
            categorical.flatten(), self.categories
        ), numeric.flatten().to_numpy(zero_copy_only=False)
        codes, numbers = (
            values.reshape(len(start_nodes), len(values) // max(len(start_nodes), 1))
            for values in flat
        )
        # Pad both to one column per feature, plus a last one for unknown features. Padding fails every split condition.
        codes, numbers = (
            np.pad(codes, ((0, 0), (0, numbers.shape[1] + 1)), constant_values=-1),
            np.pad(numbers, ((0, 0), (codes.shape[1], 1)), constant_values=np.nan),
        )
        row_nodes = start_nodes.copy()
        active_rows = np.arange(len(start_nodes))
        while len(active_rows):
            current = row_nodes[active_rows]
            indexer = active_rows, self.features[current]
            is_true = (codes[indexer] == self.codes[current]) | (
                numbers[indexer] >= self.thresholds[current]
            )
            next_nodes = self.children[current, 1 - is_true]
            active_rows = active_rows[next_nodes >= 0]
            row_nodes[active_rows] = next_nodes[next_nodes >= 0]
        return self.ends.take(row_nodes)


def route_in_tasks(df: DataFrame, nodes: DataFrame) -> DataFrame | None:
    """Add ``leaf_id`` and ``prediction`` to packed rows that have a ``model_id``.

    Return None if even the top nodes are too large to broadcast. ``nodes`` is a staged node table with the schema
    prepared by ``predict_with_trees``.
    """
    if fits_broadcast(nodes):
        return _route_from_roots(df, nodes)
    top_nodes = _top_tree_nodes(nodes)
    return (
        _route_by_subtree(df, nodes, top_nodes) if fits_broadcast(top_nodes) else None
    )


def _route_from_roots(df: DataFrame, nodes: DataFrame) -> DataFrame:
    node_table = nodes.toArrow().sort_by("model_id")
    roots = np.flatnonzero(pc.equal(node_table["node_id"], ROOT_ID).to_numpy())
    forest = _Forest.of(node_table)._replace(keys=None)
    model_ids = node_table["model_id"].to_numpy()[roots]

    @arrow_udf(_leaf_schema(nodes))
    def find_leaf(
        row_model_ids: pa.Array, categorical: pa.Array, numeric: pa.Array
    ) -> pa.Array:
        return forest.walk(
            roots[model_ids.searchsorted(row_model_ids.to_numpy())],
            categorical,
            numeric,
        )

    # Predicate pushdown would duplicate a deterministic UDF into any later filter on its result.
    routed = df.withColumn(
        "_end", find_leaf.asNondeterministic()("model_id", CATEGORICAL_COL, NUMERIC_COL)
    )
    return routed.drop("leaf_id", "prediction").select("*", "_end.*").drop("_end")


def _top_tree_nodes(nodes: DataFrame) -> DataFrame:
    """Return the roots, plus the children of every node with roughly ``GROUP_ROWS / 4`` descendants or more."""
    sample_interval = max(
        1, GROUP_ROWS.of(nodes.sparkSession) // (4 * _SAMPLED_PER_SUBTREE)
    )
    children = (
        nodes.filter(pmod(xxhash64(*NODE_KEY), lit(sample_interval)) == 0)
        .selectExpr(*NODE_KEY, "explode(sequence(1, length(node_id))) AS level")
        .groupBy("model_id", expr("left(node_id, level) AS parent"))
        .count()
        .filter(col("count") >= _SAMPLED_PER_SUBTREE)
        .selectExpr(
            "model_id",
            "explode(array(concat(parent, 0), concat(parent, 1))) AS node_id",
        )
    )
    return stage(
        nodes.filter(col("node_id") == ROOT_ID).union(
            lookup_join(nodes, stage(children), NODE_KEY, "left_semi")
        )
    )


def _route_by_subtree(
    df: DataFrame, nodes: DataFrame, top_nodes: DataFrame
) -> DataFrame:
    spark = df.sparkSession
    row_id_col = unique_column_name(df, "_row")

    def traverse_subtree(group: pa.Table, subtree: pa.Table) -> pa.Table:
        forest = _Forest.of(subtree)
        start_nodes = _index_in(
            _node_keys(group["model_id"], group["_root"]), forest.keys
        )
        leaves = forest.walk(
            start_nodes,
            group[CATEGORICAL_COL].combine_chunks(),
            group[NUMERIC_COL].combine_chunks(),
        )
        return pa.table(
            [*leaves.flatten(), group[row_id_col]],
            ["leaf_id", "prediction", row_id_col],
        )

    routed = (
        _route_from_roots(df, top_nodes)
        .drop("prediction")
        .withColumnRenamed("leaf_id", "_root")
    )
    routed = stage(routed.withColumn(row_id_col, monotonically_increasing_id()))
    # Salt the rows and replicate hot subtrees, so that each replica gets at most about ``GROUP_ROWS`` rows.
    num_replicas = ceil(count("*") / max(1, GROUP_ROWS.of(spark))).alias("_copies")
    replica_counts = broadcast(stage(routed.groupBy(*_SUBTREE_KEY).agg(num_replicas)))
    salted = routed.join(replica_counts, list(_SUBTREE_KEY)).selectExpr(
        *_SUBTREE_KEY,
        f"pmod(xxhash64({row_id_col}), _copies) AS _copy",
        row_id_col,
        CATEGORICAL_COL,
        NUMERIC_COL,
    )
    subtrees = _with_subtree_roots(nodes, top_nodes).join(
        replica_counts, list(_SUBTREE_KEY)
    )
    subtrees = subtrees.selectExpr("*", "explode(sequence(0, _copies - 1)) AS _copy")

    # Set the partition count explicitly because Spark would size partitions by bytes rather than compute cost.
    keys = [*_SUBTREE_KEY, "_copy"]
    num_partitions = shuffle_partitions(spark)
    salted, subtrees = (
        table.repartition(num_partitions, *keys).groupBy(*keys)
        for table in (salted, subtrees)
    )
    predictions = salted.cogroup(subtrees).applyInArrow(
        traverse_subtree, f"{_leaf_schema(nodes)}, {row_id_col} bigint"
    )
    return routed.join(stage(predictions).hint("merge"), row_id_col).drop(
        row_id_col, "_root"
    )


def _with_subtree_roots(nodes: DataFrame, top_nodes: DataFrame) -> DataFrame:
    """Add ``_root``, the deepest of the top nodes on the path to each node."""
    top_table = top_nodes.select(*NODE_KEY).toArrow()
    top_table = top_table.append_column("key", _node_keys(*top_table.columns)).sort_by(
        "key"
    )
    keys = top_table["key"].to_numpy()
    top_node_ids = top_table["node_id"].combine_chunks()

    # IDs sort in preorder, so a node's subtree root is the last top node that sorts at or before it.
    @arrow_udf("string")
    def find_subtree_root(model_ids: pa.Array, node_ids: pa.Array) -> pa.Array:
        insertion_points = keys.searchsorted(
            _node_keys(model_ids, node_ids).to_numpy(zero_copy_only=False), "right"
        )
        return top_node_ids.take(np.maximum(insertion_points - 1, 0))

    nodes_with_roots = nodes.withColumn(
        "_root", find_subtree_root.asNondeterministic()(*NODE_KEY)
    )
    return nodes_with_roots.filter(col("node_id").startswith(col("_root")))


def _leaf_schema(nodes: DataFrame) -> str:
    return f"leaf_id string, prediction {dict(nodes.dtypes)['_prediction']}"


def _node_keys(model_ids: pa.Array, node_ids: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        model_ids.cast(pa.string()), node_ids.cast(pa.string()), ":"
    )


def _index_in(values: pa.Array, value_set: pa.Array, absent: int = -1) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(absent).to_numpy()
