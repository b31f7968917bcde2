"""Level-wise tree training: one aggregation query finds the best split for every open node of every tree.

Categories are counted only on the smaller branch of each split. Nodes small enough for a single task leave the loop,
and their subtrees are grown in parallel within tasks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.arrays import list_array_to_matrix
from labelgrove.functions.impurity import ClassCounts, Impurity, entropy, is_arithmetic
from labelgrove.functions.sql import column, constant_array
from labelgrove.operators.patterns import FLAT_COUNTS, Patterns
from labelgrove.operators.tree.gains import (
    array_gains,
    category_tests,
    split_gain,
    select_best_splits,
    threshold_splits,
    value_buckets,
    with_split_sizes,
)
from labelgrove.operators.tree.levels import Level, union_levels
from labelgrove.operators.tree.nodes import NODE_KEY, SPLIT_COLUMNS
from labelgrove.operators.tree.subtrees import grow_subtrees_in_tasks
from labelgrove.plans.counts import MAX_SHORT_ARRAY_LENGTH, array_sum_sql
from labelgrove.plans.limits import GROUP_ROWS, distinct_keys
from labelgrove.plans.lineage import materialize, release, rematerialize, restage

# Rewrite the rows of open nodes at least this often, to bound the query plan size and drop rows of finished nodes.
_LEVELS_PER_REWRITE = 6
# Even for small tables, a cell is never assigned to a single task if it holds more than this fraction of the rows.
_LARGEST_TASK_SHARE = 0.4


def fit_tree(
    df: DataFrame,
    features: Features,
    label: str = "label",
    impurity: Impurity = entropy,
    max_depth: int | None = None,
) -> DataFrame:
    """Fit one tree on the rows with a non-null label. For thousands of classes or more, see ``fit_many_class_tree``."""
    labelled_df = df.filter(column(label).isNotNull())
    return grow_trees(
        Patterns.of(labelled_df, features, label, distinct_keys(labelled_df, label)),
        [impurity],
        max_depth,
    )


def grow_trees(
    patterns: Patterns,
    criteria: Sequence[Impurity] = (entropy,),
    max_depth: int | None = None,
) -> DataFrame:
    """Grow one tree per sample and criterion, and return their node table.

    A node is a leaf if it is pure, is at ``max_depth``, or has no split with a positive gain. Nodes also have
    ``depth``, ``gain``, ``n`` and the ``counts`` of the ``classes``. Each node predicts its majority class, with ties
    going to the first class.
    """
    patterns.require_rows()
    spark = patterns.table.sparkSession
    features = patterns.features
    width = len(patterns.samples) * len(patterns.classes) + 1
    find_best_splits = _make_split_finder(patterns, criteria, width)
    staged_df = df = patterns.table.selectExpr(
        "0L AS cell", CATEGORICAL_COL, NUMERIC_COL, f"{FLAT_COUNTS} AS counts"
    )
    n_rows = df.count()
    max_task_rows = (
        min(GROUP_ROWS.of(spark), int(_LARGEST_TASK_SHARE * n_rows))
        if all(map(is_arithmetic, criteria))
        else 0
    )

    levels = [
        level := Level.of_roots(
            [counts for counts in patterns.totals.tolist() for _ in criteria], n_rows
        )
    ]
    category_counts, pending_subtrees = None, []

    def grow_pending_subtrees() -> None:
        if pending_subtrees:
            cells, nodes = (
                reduce(DataFrame.union, tables)
                for tables in zip(*pending_subtrees, strict=True)
            )
            levels.append(
                Level(
                    None,
                    materialize(
                        grow_subtrees_in_tasks(cells, nodes, criteria, max_depth)
                    ),
                )
            )
            pending_subtrees.clear()

    for depth in count() if max_depth is None else range(max_depth):
        small_nodes, large_nodes = level.open_nodes(max_task_rows)
        if small_nodes:
            cells, nodes = small_nodes.receive(df, features), union_levels(
                spark, [small_nodes]
            )
            pending_subtrees.append(
                [table.withColumn("depth", lit(depth)) for table in (cells, nodes)]
            )
        if not large_nodes:
            break
        if depth:
            category_counts = rematerialize(
                category_counts,
                _child_category_counts(
                    large_nodes, df, category_counts, features, width
                ),
            )
            df = large_nodes.receive(df, features)
        else:
            category_counts = materialize(category_tests(df, features, ["cell"], width))
        if depth and (large_nodes.needs_shuffle or depth % _LEVELS_PER_REWRITE == 0):
            grow_pending_subtrees()
            staged_df = df = restage(staged_df, df)
        levels.append(
            level := large_nodes.split_by(
                find_best_splits(df, category_counts, large_nodes)
            )
        )
    grow_pending_subtrees()
    release(staged_df)
    return materialize(_build_node_table(union_levels(spark, levels), patterns))


def _child_category_counts(
    level: Level, df: DataFrame, tallies: DataFrame, features: Features, width: int
) -> DataFrame:
    """Compute category counts for a level's cells from the parent level's rows and category counts (``tallies``).

    Only the smaller child of each split is counted. The larger child's counts are the parent's minus its sibling's.
    """
    parent_counts = level.join(
        tallies.withColumnRenamed("cell", "parent_cell"),
        "parent_cell",
        "cell",
        "is_larger",
    )
    smaller_child_df = level.smaller_sides(df, features)
    child_counts = category_tests(
        smaller_child_df,
        features,
        ["cell"],
        width,
        carried=parent_counts.filter("is_larger"),
    )
    return child_counts.filter(f"true_counts[{width - 1}] > 0")


def _make_split_finder(
    patterns: Patterns, criteria: Sequence[Impurity], width: int
) -> Callable[[DataFrame, DataFrame, Level], DataFrame]:
    """Return a function that finds each node's best split, if any, from a level's rows, category counts and nodes."""
    features = patterns.features
    n_classes = len(patterns.classes)
    gain = _gain_by_model(criteria, n_classes)
    bucket = value_buckets(patterns.table, features) if features.numeric else None

    def slice_sample_counts(counts_col: str) -> str:
        return f"slice({counts_col}, int(model_id div {len(criteria)}) * {n_classes} + 1, {n_classes})"

    def find_best_splits(df: DataFrame, tallies: DataFrame, level: Level) -> DataFrame:
        splits = tallies.selectExpr("*", "true_counts AS equal_counts")
        if features.numeric:
            splits = splits.unionByName(
                threshold_splits(df, features, bucket, ["cell"], width)
            )
        candidates = (
            level.join(splits, "cell", *NODE_KEY, "counts", "cell_size")
            .filter(f"array_max({slice_sample_counts('equal_counts')}) > 0")
            .selectExpr(
                "* EXCEPT (true_counts)",
                f"{slice_sample_counts('true_counts')} AS true_counts",
                f"true_counts[{width - 1}] AS true_size",
            )
        )
        scored = with_split_sizes(candidates, n_classes).withColumn("gain", gain)
        return select_best_splits(
            scored,
            ["cell", "model_id"],
            keep=["node_id", "counts", "cell_size", "true_size"],
        )

    return find_best_splits


def _gain_by_model(criteria: Sequence[Impurity], n_classes: int) -> Column:
    """Return each candidate split's gain under its model's criterion.

    Uses a native expression, or an Arrow UDF if that would need too many terms and all criteria are arithmetic.
    """
    if n_classes > MAX_SHORT_ARRAY_LENGTH and all(map(is_arithmetic, criteria)):

        @arrow_udf("double")
        def gain_udf(
            model_ids: pa.Array, counts: pa.Array, true_counts: pa.Array
        ) -> pa.Array:
            gains_by_criterion = [
                array_gains(
                    criterion,
                    list_array_to_matrix(counts),
                    list_array_to_matrix(true_counts),
                )
                for criterion in criteria
            ]
            return pa.array(
                np.choose(model_ids.to_numpy() % len(criteria), gains_by_criterion)
            )

        return gain_udf("model_id", "counts", "true_counts")

    def impurity(counts: ClassCounts) -> Column:
        impurity_expr = criteria[0](counts)
        for index, criterion in enumerate(criteria[1:], start=1):
            impurity_expr = when(
                col("model_id") % len(criteria) == index, criterion(counts)
            ).otherwise(impurity_expr)
        return impurity_expr

    return split_gain(impurity, n_classes)


def _build_node_table(nodes: DataFrame, patterns: Patterns) -> DataFrame:
    parent_id_sql = "left(node_id, length(node_id) - 1) AS node_id"
    splits = nodes.filter("side = 0").selectExpr(
        "model_id", parent_id_sql, *SPLIT_COLUMNS, "gain"
    )
    classes = constant_array(patterns.classes, patterns.class_type)
    nodes_with_splits = nodes.select(*NODE_KEY, "counts").join(
        splits, list(NODE_KEY), "left"
    )
    return nodes_with_splits.select(
        *NODE_KEY,
        expr("length(node_id) - 1 AS depth"),
        patterns.features.name_of().alias("feature"),
        "category",
        "threshold",
        "gain",
        expr(array_sum_sql("counts", len(patterns.classes))).alias("n"),
        classes.alias("classes"),
        "counts",
        classes[expr("int(array_position(counts, array_max(counts))) - 1")].alias(
            "prediction"
        ),
    )
