"""Candidate splits and their gains, computed for any number of groups at once (tree nodes, sites or regions).

Each row has an array of class ``counts``. A single aggregation computes ``true_counts`` for every candidate; the
false branch's counts are derived by subtracting them from the group's ``counts``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from labelgrove.features import Features
from labelgrove.functions.impurity import ClassCounts, Impurity
from labelgrove.functions.sql import array_sql
from labelgrove.operators.measures import quantile_edges
from labelgrove.operators.tree.nodes import SPLIT_COLUMNS
from labelgrove.plans.codegen import without_whole_stage_codegen
from labelgrove.plans.counts import (
    MAX_SHORT_ARRAY_LENGTH,
    explode_counts,
    aggregate_counts,
    sum_arrays,
    array_sum_sql,
)
from labelgrove.plans.joins import join_on, lookup_join
from labelgrove.plans.lineage import materialize, shuffle_partitions
from labelgrove.plans.ranks import with_running_totals

# Gains are compared at this many decimals, so that floating-point noise neither breaks a tie nor causes a split.
GAIN_DECIMALS = 12

_MAX_VALUE_BUCKETS = 2048


def category_tests(
    df: DataFrame,
    features: Features,
    by: Sequence[str] = (),
    n_classes: int = 2,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return one candidate split per group and observed category. Supports streaming input if there are few classes.

    ``carried`` holds previously computed candidates whose counts are merged into the result.
    """
    keys = [*by, "feature_index", "category"]
    if n_classes <= MAX_SHORT_ARRAY_LENGTH:
        pairs = features.category_pairs(df, *by, "counts")
        if carried is not None:
            pairs = pairs.unionByName(
                carried.selectExpr(*keys, "true_counts AS counts")
            )
        splits = pairs.groupBy(*keys).agg(
            sum_arrays("counts", n_classes).alias("true_counts")
        )
    else:
        exploded = features.category_pairs(
            explode_counts(df, "counts"), *by, "slot", "amount"
        )
        if carried is not None:
            exploded = exploded.unionByName(
                explode_counts(carried, "true_counts").select(exploded.columns)
            )
        splits = aggregate_counts(exploded, keys, n_classes, "true_counts")
    return splits.selectExpr("*", "double(NULL) AS threshold")


def value_buckets(df: DataFrame, features: Features) -> Column:
    """Build the quantile ``bucket`` expression for ``threshold_splits``.

    It distributes the values of each numeric feature across tasks, and can be reused for any subset of ``df``.
    """
    n_buckets = min(shuffle_partitions(df.sparkSession), _MAX_VALUE_BUCKETS)
    edges = array_sql(quantile_edges(df, features, n_buckets), "array<double>")
    feature_edges = f"get({edges}, feature_index - {len(features.categorical)})"
    # Binary search for the number of edges at or below the value.
    strides = array_sql(
        (1 << bit for bit in reversed(range((n_buckets + 1).bit_length()))), "int"
    )
    search_step = f"(found, stride) -> IF(get({feature_edges}, found + stride - 1) <= value, found + stride, found)"
    return expr(f"-aggregate({strides}, 0, {search_step})")


def threshold_splits(
    df: DataFrame,
    features: Features,
    bucket: Column,
    by: Sequence[str] = (),
    n_classes: int = 2,
) -> DataFrame:
    """Return one candidate split per group, numeric feature and distinct finite value.

    ``equal_counts`` holds the class counts of the rows whose value equals the threshold.
    """
    count_cols = [f"class_{index}" for index in range(n_classes)]
    value_counts = (
        features.measure_pairs(df, *by, "counts")
        .filter("value IS NOT NULL")
        .groupBy(*by, "feature_index", "value")
        .agg(
            *[
                expr(f"sum(counts[{index}]) AS {name}")
                for index, name in enumerate(count_cols)
            ]
        )
    )
    cumulative_counts = with_running_totals(
        value_counts, count_cols, ["-value"], [*by, "feature_index"], bucket
    )
    return cumulative_counts.filter("abs(value) < double('inf')").selectExpr(
        *by,
        "feature_index",
        "string(NULL) AS category",
        "value AS threshold",
        f"array({', '.join(f'running_{name}' for name in count_cols)}) AS true_counts",
        f"array({', '.join(count_cols)}) AS equal_counts",
    )


def with_split_sizes(splits: DataFrame, n_classes: int = 2) -> DataFrame:
    """Add ``n``, ``n_true`` and ``n_false`` to splits that have ``counts`` and ``true_counts``."""
    n_sql = array_sum_sql("counts", n_classes)
    n_true_sql = array_sum_sql("true_counts", n_classes)
    return splits.selectExpr(
        "*",
        f"{n_sql} AS n",
        f"{n_true_sql} AS n_true",
        f"{n_sql} - {n_true_sql} AS n_false",
    )


def with_overall_split_sizes(
    splits: DataFrame, df: DataFrame, n_classes: int = 2
) -> DataFrame:
    """Add the total class ``counts`` of ``df`` to its ungrouped splits, then apply ``with_split_sizes``."""
    counts = [
        count or 0 for count in df.agg(sum_arrays("counts", n_classes)).first()[0]
    ]
    return with_split_sizes(
        splits.selectExpr("*", f"{array_sql(counts, 'bigint')} AS counts"), n_classes
    )


def split_gain(impurity: Impurity, n_classes: int = 2) -> Column:
    """Return the group's impurity minus the size-weighted average impurity of its non-empty branches.

    Requires the columns added by ``with_split_sizes``.
    """

    def weighted_impurity(count_template: str, size_col: str) -> Column:
        counts = [
            expr(f"double({count_template.format(index)})")
            for index in range(n_classes)
        ]
        class_counts = ClassCounts(counts, expr(f"double({size_col})"))
        return when(
            class_counts.total > 0, class_counts.total * impurity(class_counts)
        ).otherwise(0.0)

    # Sum the two branches first, so that swapping them gives exactly the same floating-point gain.
    child_impurity = weighted_impurity(
        "get(true_counts, {0})", "n_true"
    ) + weighted_impurity("get(counts, {0}) - get(true_counts, {0})", "n_false")
    return without_whole_stage_codegen(
        (weighted_impurity("get(counts, {0})", "n") - child_impurity) / col("n")
    )


def array_gains(
    impurity: Impurity, counts: np.ndarray, true_counts: np.ndarray
) -> np.ndarray:
    """Compute ``split_gain`` in NumPy for an arithmetic impurity. Inputs have shape ``(n_splits, n_classes)``."""

    def weighted_impurity(class_counts: np.ndarray) -> np.ndarray:
        sizes = class_counts.sum(axis=1)
        safe_counts = np.where(sizes[:, None] > 0, class_counts, 1.0)
        return sizes * impurity(
            ClassCounts(list(safe_counts.T), safe_counts.sum(axis=1))
        )

    return (
        weighted_impurity(counts)
        - (weighted_impurity(true_counts) + weighted_impurity(counts - true_counts))
    ) / counts.sum(axis=1)


def select_best_splits(
    splits: DataFrame, by: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the split with the highest positive ``gain`` per group. Break ties by lowest feature index, then value."""
    fields = ", ".join(
        name
        for name in (*SPLIT_COLUMNS, "gain", "true_counts", *keep)
        if name not in by
    )
    best = expr(
        f"min(struct(-rint(gain * 1e{GAIN_DECIMALS}) AS loss, {fields})) AS best"
    )
    return (
        splits.groupBy(*by)
        .agg(best)
        .filter("best.loss < 0")
        .selectExpr(*by, "best.* EXCEPT (loss)")
    )


def best_rules(
    splits: DataFrame, features: Features, by: Sequence[str], impurity: Impurity
) -> DataFrame:
    """Return each group's ``n`` and best rule (null if no gain is positive) from two-class ``category_tests``."""
    splits = materialize(splits)
    group_counts = (
        splits.filter("feature_index = 0")
        .groupBy(*by)
        .agg(sum_arrays("true_counts", 2).alias("counts"))
    )
    best_splits = select_best_splits(
        with_split_sizes(lookup_join(splits, group_counts, by)).withColumn(
            "gain", split_gain(impurity)
        ),
        by,
    )
    return join_on(group_counts, best_splits, by, "left").select(
        *by,
        expr(array_sum_sql("counts", 2)).alias("n"),
        features.name_of().alias("feature"),
        "category",
        expr(array_sum_sql("true_counts", 2)).alias("n_true"),
        "gain",
    )
