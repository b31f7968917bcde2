"""Decision tree interpretation: rule extraction, text rendering, accuracy by depth and feature importance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    format_string,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
)

from labelgrove.functions.numeric import safe_divide
from labelgrove.operators.prepare import decode_labels
from labelgrove.operators.tree.nodes import (
    NODE_KEY,
    ROOT_ID,
    counts_by_leaf,
    counts_by_node,
    with_paths,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.ranks import with_row_number

# Captions for the true and false branches of a split in a rendered tree.
BRANCH_CAPTIONS = ("Yes", "No")

_CONDITION_SQL = """
    step -> IF(step.threshold IS NULL,
               concat(step.feature, IF(step.holds, ' == ', ' != '), chr(39), step.category, chr(39)),
               concat(IF(step.holds, '', 'NOT '), step.feature, ' >= ', step.threshold))"""


def leaf_rules(nodes: DataFrame, leaf_assignments: DataFrame) -> DataFrame:
    """Return one ``rule`` per leaf, with its ``position`` in the tree, row count and number of correct predictions."""
    rules = (
        with_paths(nodes)
        .filter("feature IS NULL")
        .join(
            counts_by_leaf(leaf_assignments).withColumnRenamed("counts", "reached"),
            list(NODE_KEY),
            "left",
        )
        .selectExpr(
            "model_id",
            "node_id AS leaf_id",
            f"array_join(transform(path, {_CONDITION_SQL}), ' AND ') AS rule",
            "get(path, 0).feature AS root_feature",
            "prediction",
            "coalesce(reached[0] + reached[1], 0) AS n",
            "coalesce(reached[prediction], 0) AS n_correct",
        )
    )
    return with_row_number(rules, "position", order=["leaf_id"], by=["model_id"])


def format_tree(
    nodes: DataFrame,
    class_names: Mapping[int, str],
    captions: tuple[str, str] = BRANCH_CAPTIONS,
) -> DataFrame:
    """Render one tree as indented lines, with ``line_no``, ``line_text`` and the source ``node_id``.

    Node ids sort in pre-order with the true branch first, so a sort replaces recursive traversal.
    """
    split_text = when(
        isnull("threshold"), format_string("%s == '%s' ?", "feature", "category")
    ).otherwise(format_string("%s >= %s ?", "feature", "threshold"))
    leaf_text = concat(lit("--> "), decode_labels("prediction", class_names))
    branch_headings = [lit(f" {caption}:") for caption in captions]
    node_lines = when(isnull("feature"), array(leaf_text)).otherwise(
        array(split_text, *branch_headings)
    )
    lines = nodes.select(
        "node_id", posexplode(node_lines).alias("part", "text")
    ).selectExpr(
        "node_id",
        "concat(repeat('   ', length(node_id) - 1), text) AS line_text",
        "IF(part = 0, node_id, concat(node_id, part - 1)) AS next_node",
        "part = 0 AS is_own",
    )
    return with_row_number(lines, "line_no", order=["next_node", "is_own"]).select(
        "line_no", "node_id", "line_text"
    )


def depth_curve(nodes: DataFrame, val_leaf_assignments: DataFrame) -> DataFrame:
    """Compute the leaf count and accuracies of one fitted tree truncated at each ``max_depth``.

    ``selected`` flags the smallest depth with the best validation accuracy. A truncated tree is just the upper levels
    of the full tree, so nothing is refitted and the validation rows traverse the tree only once.
    """
    val_counts = counts_by_node(val_leaf_assignments).withColumnRenamed(
        "counts", "held_out"
    )
    count_exprs = {
        "leaves": "1",
        "train_rows": "n",
        "train_right": "counts[prediction]",
        "validation_rows": "coalesce(held_out[0] + held_out[1], 0)",
        "validation_right": "coalesce(held_out[prediction], 0)",
    }
    level_counts = (
        nodes.join(val_counts, list(NODE_KEY), "left")
        .groupBy(col("depth").alias("max_depth"))
        .agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()],
            *[
                F.expr(f"sum(IF(feature IS NULL, {expr}, 0)) AS ended_{name}")
                for name, expr in count_exprs.items()
            ],
        )
    )
    # The window input is small: one row per level.
    preceding_levels = Window.orderBy("max_depth").rowsBetween(
        Window.unboundedPreceding, -1
    )
    truncated_counts = level_counts.withColumns(
        {
            name: col(name)
            + coalesce(F.sum(f"ended_{name}").over(preceding_levels), lit(0))
            for name in count_exprs
        }
    )
    return truncated_counts.select(
        "max_depth",
        col("leaves").alias("n_leaves"),
        safe_divide("train_right", "train_rows").alias("train_accuracy"),
        safe_divide("validation_right", "validation_rows").alias("validation_accuracy"),
        (
            row_number().over(Window.orderBy(desc("validation_right"), "max_depth"))
            == 1
        ).alias("selected"),
    )


def gain_by_feature(nodes: DataFrame) -> DataFrame:
    """Compute ``n_tests`` (split count) and ``tree_gain`` (gain weighted by row fraction) per tree and ``feature``."""
    root_sizes = nodes.filter(col("node_id") == ROOT_ID).selectExpr(
        "model_id", "n AS n_root"
    )
    return (
        lookup_join(nodes.filter("feature IS NOT NULL"), root_sizes, ["model_id"])
        .groupBy("model_id", "feature")
        .agg(
            F.expr("count(*) AS n_tests"), F.expr("sum(gain * n / n_root) AS tree_gain")
        )
    )
