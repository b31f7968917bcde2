"""The node table, the format used to train, store and apply trees.

It has one row per ``model_id`` and ``node_id``, with ``feature``, ``category``, ``threshold`` and ``prediction``.
The root ID is ``r``; a child ID appends ``0`` for the true branch or ``1`` for the false branch. A leaf has no
feature. An unpruned tree grows with its training data, so operators never assume that a node table is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.plans.counts import sum_arrays
from labelgrove.plans.joins import lookup_join

ROOT_ID = "r"
NODE_KEY = ("model_id", "node_id")
SPLIT_COLUMNS = ("feature_index", "category", "threshold")


def branch_sql(features: Features, index: str, category: str, threshold: str) -> str:
    """Return SQL for the branch (0 or 1) that a packed row takes. Null comparisons take the false branch."""
    condition = f"get({CATEGORICAL_COL}, {index}) = {category}"
    if features.numeric:
        condition += f" OR get({NUMERIC_COL}, {index} - {len(features.categorical)}) >= {threshold}"
    return f"IF({condition}, 0, 1)"


def nodes_from_splits(splits: DataFrame) -> DataFrame:
    """Build a node table from one row per categorical split, with ``class_if_true`` and ``class_if_false``."""
    stacked = splits.selectExpr(
        "model_id",
        """stack(3, node_id, feature, category, NULL,
                    concat(node_id, '0'), NULL, NULL, class_if_true,
                    concat(node_id, '1'), NULL, NULL, class_if_false) AS (node_id, feature, category, prediction)""",
    )
    return stacked.groupBy(*NODE_KEY).agg(
        expr("max(feature) AS feature"),
        expr("max(category) AS category"),
        expr("double(NULL) AS threshold"),
        expr("max(prediction) AS prediction"),
    )


def splits_from_nodes(nodes: DataFrame) -> DataFrame:
    """Convert a node table to one row per split. This is the inverse of ``nodes_from_splits``."""
    child_predictions = (
        nodes.filter(col("node_id") != ROOT_ID)
        .withColumn("side", expr("right(node_id, 1)"))
        .groupBy("model_id", expr("left(node_id, length(node_id) - 1) AS node_id"))
        .agg(
            expr("max(IF(side = '0', prediction, NULL)) AS class_if_true"),
            expr("max(IF(side = '1', prediction, NULL)) AS class_if_false"),
        )
    )
    return (
        nodes.filter("feature IS NOT NULL")
        .select(*NODE_KEY, "feature", "category")
        .join(child_predictions, list(NODE_KEY))
    )


def with_paths(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from the root, each with a ``path`` of ancestor splits and outcomes (``holds``)."""
    splits = nodes.filter("feature IS NOT NULL").select(
        *NODE_KEY, "feature", "category", "threshold"
    )
    ancestors = (
        nodes.filter(col("node_id").rlike(rf"\A{ROOT_ID}[01]*\z"))
        .selectExpr(
            "struct(*) AS node", "explode(sequence(0, length(node_id) - 1)) AS level"
        )
        .selectExpr("*", "node.model_id", "left(node.node_id, level) AS node_id")
    )
    step_sql = "struct(level, feature, category, threshold, substr(node.node_id, level + 1, 1) = '0' AS holds)"
    return (
        lookup_join(ancestors, splits, NODE_KEY)
        .groupBy("node")
        .agg(
            expr(
                f"array_sort(collect_list(IF(feature IS NULL, NULL, {step_sql}))) AS path"
            )
        )
        .filter("size(path) = length(node.node_id) - 1")
        .select("node.*", "path")
    )


def counts_by_leaf(routed: DataFrame, num_classes: int = 2) -> DataFrame:
    """Sum the class ``counts`` for every leaf that the routed rows reach."""
    return routed.groupBy("model_id", expr("leaf_id AS node_id")).agg(
        sum_arrays("counts", num_classes).alias("counts")
    )


def counts_by_node(routed: DataFrame, num_classes: int = 2) -> DataFrame:
    """Sum the class ``counts`` for every node on the routed rows' root-to-leaf paths."""
    return (
        counts_by_leaf(routed, num_classes)
        .selectExpr("*", "explode(sequence(1, length(node_id))) AS level")
        .groupBy("model_id", expr("left(node_id, level) AS node_id"))
        .agg(sum_arrays("counts", num_classes).alias("counts"))
    )
