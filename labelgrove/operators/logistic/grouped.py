"""Per-group logistic regression for skewed groups, ranging from a single row to most of the table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.arrays import list_array_to_matrix
from labelgrove.functions.sql import quote
from labelgrove.operators.logistic.blocks import Block
from labelgrove.operators.logistic.descent import (
    DEFAULT_SCHEDULE,
    Schedule,
    run_gradient_descent,
)
from labelgrove.operators.logistic.design import (
    INTERCEPT,
    TERM_KEY,
    Design,
    require_finite_measures,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import GROUP_ROWS
from labelgrove.plans.lineage import materialize, shuffle_partitions, stage
from labelgrove.plans.ranks import with_row_number


def fit_per_group(
    df: DataFrame,
    features: Features,
    group_column: str,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Fit one model per group by gradient descent; return the group column, ``feature``, ``category`` and ``weight``.

    Group sizes are computed first. A group with at most ``GROUP_ROWS`` rows runs all its epochs in one task. Larger
    groups are distributed across the cluster and trained together, as one model with disjoint terms per group.
    """
    df = features.pack(df).selectExpr(
        f"{quote(group_column)} AS key", CATEGORICAL_COL, NUMERIC_COL, "label"
    )
    require_finite_measures(df, features)
    group_sizes = df.groupBy("key").agg(count("*").alias("n_group"))
    large_groups = materialize(
        group_sizes.filter(col("n_group") > GROUP_ROWS.of(df.sparkSession))
    )
    if large_groups.isEmpty():
        weights = _fit_small_groups(df, features, schedule)
    else:
        weights = _fit_small_groups(
            lookup_join(df, large_groups, ["key"], "left_anti"), features, schedule
        )
        weights = weights.unionByName(
            _fit_large_groups(df, large_groups, features, schedule)
        )
    return weights.withColumnRenamed("key", group_column)


def _fit_small_groups(
    df: DataFrame, features: Features, schedule: Schedule
) -> DataFrame:
    learning_rate, epochs = schedule
    names = [INTERCEPT, *features.numeric, *features.categorical]

    def fit_group(group: pa.Table) -> pa.Table:
        categories = group["texts"].combine_chunks().flatten().dictionary_encode()
        codes = (
            categories.indices.to_numpy()
            .astype(np.int64)
            .reshape(len(group), len(names))
        )
        row_weights = np.full((len(group), 1), 1 / len(group))
        labels = group["label"].to_numpy()[:, None]
        block = Block.of(
            codes * len(names) + np.arange(len(names)),
            list_array_to_matrix(group[NUMERIC_COL]),
            row_weights,
            row_weights * labels,
        )
        weights = np.zeros((len(block.positions), 1))
        for _ in range(epochs):
            weights -= learning_rate * block.gradient(weights)
        return pa.table(
            {
                "key": pa.repeat(group["key"][0], len(weights)),
                "feature": pa.array(names).take(block.positions % len(names)),
                "category": categories.dictionary.take(block.positions // len(names)),
                "weight": weights[:, 0],
            }
        )

    categories_sql = f"concat(array_repeat('', {1 + len(features.numeric)}), {CATEGORICAL_COL}) AS texts"
    # Set the partition count explicitly: Spark would size partitions by bytes, ignoring the compute cost of 101 epochs.
    partitioned = df.selectExpr(
        "key", categories_sql, NUMERIC_COL, "label"
    ).repartition(shuffle_partitions(df.sparkSession), "key")
    schema = (
        f"key {dict(df.dtypes)['key']}, feature string, category string, weight double"
    )
    return partitioned.groupBy("key").applyInArrow(fit_group, schema)


def _fit_large_groups(
    df: DataFrame, large_groups: DataFrame, features: Features, schedule: Schedule
) -> DataFrame:
    groups = materialize(with_row_number(large_groups, "number", order=["key"]))
    # Range partitioning splits a group across many tasks but keeps few groups per block, so block matrices stay dense.
    patterns = stage(
        lookup_join(df, groups, ["key"], "inner")
        .groupBy(*groups.columns, CATEGORICAL_COL, NUMERIC_COL)
        .agg(
            expr("array(count(*) / n_group) AS shares"),
            expr("array(sum(label) / n_group) AS positive_shares"),
        )
        .repartitionByRange("number", xxhash64(CATEGORICAL_COL, NUMERIC_COL))
        .sortWithinPartitions("number")
    )
    base_design = Design.of(patterns, features)
    offset = f"(number - 1) * {base_design.width}"
    group_positions = base_design.rows.selectExpr(
        "key", "number", "explode(positions) AS position"
    ).distinct()
    terms = group_positions.join(base_design.terms, "position").selectExpr(
        f"position + {offset} AS position", "key", *TERM_KEY, "start"
    )
    shifted = base_design.rows.withColumn(
        "positions", expr(f"transform(positions, position -> position + {offset})")
    )
    design = Design(materialize(terms), shifted, groups.count() * base_design.width)
    return run_gradient_descent(design, [schedule], 1, patterns.count()).drop(
        "model_id"
    )
