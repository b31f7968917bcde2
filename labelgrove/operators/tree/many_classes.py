"""Entropy trees for high-cardinality targets, such as free text, where the number of classes grows with the data.

Class counts are stored as rows rather than arrays, so neither the query plan nor any row grows with the number of
classes. This works because ``n`` rows with class counts ``c`` have ``n log n - sum(c log c)`` bits of entropy: a
split changes only the terms of the classes that occur in its true branch.
"""

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from labelgrove.errors import InputError, NoTrainingRowsError
from labelgrove.features import CATEGORICAL_COL, Features
from labelgrove.functions.sql import column
from labelgrove.operators.tree.gains import GAIN_DECIMALS
from labelgrove.operators.tree.nodes import ROOT_ID, branch_sql
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import release, restage, stage


class ManyClassTree(NamedTuple):
    """``nodes`` is a node table that also has ``depth``, ``gain``, ``n``, ``n_classes`` and ``n_majority``.

    ``class_counts`` has the row count ``n`` for each observed pair of ``node_id`` and ``class``.
    """

    nodes: DataFrame
    class_counts: DataFrame


def fit_many_class_tree(
    df: DataFrame, features: Features, label: str, max_depth: int | None = None
) -> ManyClassTree:
    """Fit the same tree as ``fit_tree`` with entropy on categorical features, for any number of classes."""
    if features.numeric:
        raise InputError("a tree for many classes takes categorical features only")
    labelled = features.pack(df.filter(column(label).isNotNull()))
    pattern_counts = labelled.groupBy(
        CATEGORICAL_COL, column(label).alias("class")
    ).agg(F.count("*").alias("n"))
    patterns = stage(pattern_counts.withColumn("node_id", lit(ROOT_ID)))
    if patterns.isEmpty():
        raise NoTrainingRowsError

    levels, splits = [], []
    child_id_sql = f"concat(node_id, {branch_sql(features, 'feature_index', 'category', 'NULL')}) AS node_id"
    for depth in count():
        levels.append(
            stage(patterns.groupBy("node_id", "class").agg(F.sum("n").alias("n")))
        )
        splits.append(
            stage(
                _find_best_splits(
                    patterns.limit(0) if depth == max_depth else patterns,
                    levels[-1],
                    features,
                )
            )
        )
        if splits[-1].isEmpty():
            break
        routed = lookup_join(patterns, splits[-1], ["node_id"], "inner").selectExpr(
            CATEGORICAL_COL, "class", "n", child_id_sql
        )
        patterns = restage(patterns, routed)
    release(patterns)

    class_counts = reduce(DataFrame.union, levels)
    node_stats = class_counts.groupBy("node_id").agg(
        expr("sum(n) AS n"),
        expr("count(*) AS n_classes"),
        expr("min(struct(-n, class)).class AS prediction"),
        expr("max(n) AS n_majority"),
    )
    nodes = node_stats.join(
        reduce(DataFrame.union, splits), "node_id", "left"
    ).withColumn("feature", features.name_of())
    node_exprs = (
        "node_id",
        "length(node_id) - 1 AS depth",
        "feature",
        "category",
        "double(NULL) AS threshold",
        "gain",
    )
    return ManyClassTree(
        nodes.selectExpr("0L AS model_id", *node_exprs, *node_stats.columns[1:]),
        class_counts,
    )


def _n_log_n_sql(n: str) -> str:
    """Return SQL for ``n log n`` as a decimal, so that sums are exact and equally good splits have identical gains."""
    return f"CAST(coalesce(({n}) * log2({n}), 0) AS decimal(32, 16))"


def _find_best_splits(
    patterns: DataFrame, class_counts: DataFrame, features: Features
) -> DataFrame:
    """Return each node's best split (``feature_index``, ``category`` and ``gain``) if its gain is positive."""
    split_key = ("node_id", "feature_index", "category")
    grouped = features.category_pairs(patterns, "node_id", "class", "n").groupBy(
        *split_key, "class"
    )
    by_class = lookup_join(
        grouped.agg(F.sum("n").alias("passing")), class_counts, ["node_id", "class"]
    )
    delta_sql = f"{_n_log_n_sql('passing')} + {_n_log_n_sql('n - passing')} - {_n_log_n_sql('n')}"
    by_split = by_class.groupBy(*split_key).agg(
        expr("sum(passing) AS passing"), expr(f"sum({delta_sql}) AS of_classes")
    )
    best_split = expr(
        f"min(struct(-rint(gain * 1e{GAIN_DECIMALS}) AS loss, feature_index, category, gain)) AS best"
    )
    return (
        lookup_join(
            by_split,
            class_counts.groupBy("node_id").agg(F.sum("n").alias("n")),
            ["node_id"],
        )
        .selectExpr(*split_key, f"double(of_classes - ({delta_sql})) / n AS gain")
        .groupBy("node_id")
        .agg(best_split)
        .filter("best.loss < 0")
        .selectExpr("node_id", "best.* EXCEPT (loss)")
    )
