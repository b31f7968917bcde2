"""Prediction by routing rows to the leaves of trees of any size."""

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, min_by

from labelgrove.errors import NoModelError
from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.sql import array_sql, column, string_literal_sql
from labelgrove.operators.patterns import replicate_per_model
from labelgrove.operators.tree.nodes import NODE_KEY, ROOT_ID, branch_sql
from labelgrove.operators.tree.routing import route_in_tasks
from labelgrove.plans.codegen import without_whole_stage_codegen, with_barrier_column
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import collect_if_small, distinct_keys, fits_broadcast
from labelgrove.plans.lineage import stage

_LEVELS_PER_REWRITE = 12


def predict_with_trees(
    rows: DataFrame, nodes: DataFrame, features: Features
) -> DataFrame:
    """Add ``leaf_id`` and ``prediction``. Rows without a ``model_id`` are replicated for every tree.

    Small trees compile to a ``CASE`` expression, making the result a plain projection. Large trees are traversed
    inside tasks. Level-by-level joins are used only for streaming input, or if even the top nodes of the trees are
    too large to broadcast.
    """
    rows = features.pack(rows)
    nodes = nodes.withColumn("_index", features.index_of()).selectExpr(
        *NODE_KEY,
        "feature IS NOT NULL AS _is_test",
        "_index",
        "category AS _category",
        "threshold AS _threshold",
        "prediction AS _prediction",
    )
    collected = collect_if_small(nodes)
    if collected is None:
        nodes = stage(nodes)
        model_ids = distinct_keys(nodes.filter(col("node_id") == ROOT_ID), "model_id")
    else:
        model_ids = sorted(
            node.model_id for node in collected if node.node_id == ROOT_ID
        )
    if not model_ids:
        raise NoModelError("there is no tree to predict with")
    if collected is None:
        replicated = replicate_per_model(rows, model_ids).drop("_slot")
        routed = None if rows.isStreaming else route_in_tasks(replicated, nodes)
        return (
            _route_by_joins(replicated, nodes, features) if routed is None else routed
        )
    return _route_by_case(
        rows, collected, model_ids, features, dict(nodes.dtypes)["_prediction"]
    )


def _route_by_case(
    rows: DataFrame,
    nodes: list[Row],
    model_ids: list[int],
    features: Features,
    prediction_type: str,
) -> DataFrame:
    leaves = [node for node in nodes if not node._is_test]
    case_exprs = _case_expressions(nodes, leaves, model_ids)
    if "model_id" in rows.columns:
        case_exprs = [
            f"IF(model_id = {model_id}, {expr}, NULL)"
            for model_id, expr in zip(model_ids, case_exprs, strict=True)
        ]

    feature_exprs = [
        f"{CATEGORICAL_COL}[{index}]" for index in range(len(features.categorical))
    ]
    feature_exprs += [
        f"{NUMERIC_COL}[{index}]" for index in range(len(features.numeric))
    ]
    aliases = [f"_value_{index}" for index in range(len(feature_exprs))]
    return (
        rows.selectExpr(
            "*",
            *[
                f"{expr} AS {alias}"
                for alias, expr in zip(aliases, feature_exprs, strict=True)
            ],
        )
        .withColumn(
            "_leaves",
            without_whole_stage_codegen(F.expr(f"array({', '.join(case_exprs)})")),
        )
        .selectExpr("*", "posexplode_outer(_leaves) AS (_slot, _leaf)")
        .filter("_leaf IS NOT NULL")
        .drop("model_id", "_leaves", *aliases)
        .selectExpr(
            "* EXCEPT (_slot, _leaf)",
            f"{array_sql(model_ids, 'bigint')}[_slot] AS model_id",
            f"{array_sql((leaf.node_id for leaf in leaves), 'string')}[_leaf] AS leaf_id",
            f"{array_sql((leaf._prediction for leaf in leaves), prediction_type)}[_leaf] AS prediction",
        )
    )


def _case_expressions(
    nodes: list[Row], leaves: list[Row], model_ids: list[int]
) -> list[str]:
    """Build one SQL expression per tree for the index in ``leaves`` of the leaf that a row reaches.

    A split's larger branch continues the current ``CASE`` and only the smaller one opens a new ``CASE``, so the
    nesting is logarithmic in the size of the tree, regardless of its depth.
    """
    splits = {node[:2]: node for node in nodes if node._is_test}
    leaf_indexes = {leaf[:2]: index for index, leaf in enumerate(leaves)}
    subtree_sizes = Counter(
        (leaf.model_id, leaf.node_id[:end])
        for leaf in leaves
        for end in range(1, len(leaf.node_id) + 1)
    )

    def build_case_sql(model_id: int, node_id: str) -> str:
        clauses = []
        while split := splits.get((model_id, node_id)):
            smaller_id, node_id = sorted(
                (node_id + "0", node_id + "1"),
                key=lambda child: subtree_sizes[model_id, child],
            )
            condition = (
                _split_condition_sql(split)
                if smaller_id.endswith("0")
                else f"({_split_condition_sql(split)}) IS NOT TRUE"
            )
            clauses.append(
                f"WHEN {condition} THEN {build_case_sql(model_id, smaller_id)}"
            )
        leaf_index = leaf_indexes[model_id, node_id]
        return (
            f"CASE {' '.join(clauses)} ELSE {leaf_index} END"
            if clauses
            else str(leaf_index)
        )

    return [build_case_sql(model_id, ROOT_ID) for model_id in model_ids]


def _split_condition_sql(split: Row) -> str:
    if split._index is None:
        return "false"
    if split._threshold is None:
        return f"_value_{split._index} = {string_literal_sql(split._category)}"
    return f"_value_{split._index} >= {split._threshold!r}D"


def _route_by_joins(rows: DataFrame, nodes: DataFrame, features: Features) -> DataFrame:
    branch = branch_sql(features, "_index", "_category", "_threshold")
    next_node_sql = f"IF(_is_test, concat(node_id, {branch}), node_id)"
    updates = {
        "node_id": col("_next"),
        "prediction": coalesce("_prediction", "prediction"),
    }
    active_df = rows.withColumns({"node_id": lit(ROOT_ID), "prediction": lit(None)})
    finished_dfs = []
    all_small = fits_broadcast(nodes)
    for id_length in range(1, nodes.agg(F.max(length("node_id"))).first()[0] + 1):
        level = nodes.filter(length("node_id") == id_length)
        is_small = all_small or fits_broadcast(level)
        joined = with_barrier_column(
            lookup_join(active_df, level, NODE_KEY, "left", is_small),
            "_next",
            next_node_sql,
        )
        active_df = joined.withColumns(updates).drop(
            "_next", *level.drop(*NODE_KEY).columns
        )
        if not rows.isStreaming and (
            not is_small or id_length % _LEVELS_PER_REWRITE == 0
        ):
            active_df = stage(active_df)
            finished_dfs.append(active_df.filter(length("node_id") <= id_length))
            active_df = active_df.filter(length("node_id") > id_length)
            if active_df.isEmpty():
                break
    return reduce(DataFrame.unionByName, finished_dfs, active_df).withColumnRenamed(
        "node_id", "leaf_id"
    )


def with_first_seen_labels(
    rows: DataFrame, nodes: DataFrame, features: Features, id_column: str
) -> DataFrame:
    """Replace each leaf's majority-class prediction with the ``label`` of its row with the lowest ID."""
    routed = predict_with_trees(rows, nodes, features).withColumnRenamed(
        "leaf_id", "node_id"
    )
    first_labels = routed.groupBy(*NODE_KEY).agg(
        min_by("label", column(id_column)).alias("_first")
    )
    relabelled = nodes.join(first_labels, list(NODE_KEY), "left").withColumn(
        "prediction", coalesce("_first", "prediction")
    )
    return relabelled.drop("_first")
