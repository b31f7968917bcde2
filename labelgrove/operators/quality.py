"""Data quality checks: validate categories against a code book and compare new data with the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.sql import quote, string_literal_sql
from labelgrove.operators.encoding import look_up_categories
from labelgrove.operators.prepare import RowSplit, split_by_condition
from labelgrove.operators.profile import category_counts
from labelgrove.plans.codegen import with_barrier_column
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import materialize


def check_categories(
    df: DataFrame, features: Features, code_book: DataFrame
) -> RowSplit:
    """Split rows by whether all their non-null categories are in ``code_book``. Invalid rows get ``violations``."""
    declared = code_book.select("feature", "category", lit(True).alias("declared"))
    enriched_df = look_up_categories(df, features, declared, "declared", "_declared")
    conditions, violation_exprs = [], []
    for index, name in enumerate(features.categorical):
        conditions.append(
            f"get(_declared, {index}) IS NULL AND {quote(name)} IS NOT NULL"
        )
        violation_exprs.append(
            f"IF({conditions[-1]}, named_struct('feature', {string_literal_sql(name)}, 'category', {quote(name)}), NULL)"
        )
    flagged_df = with_barrier_column(
        enriched_df.drop(CATEGORICAL_COL, NUMERIC_COL),
        "_valid",
        f"NOT ({' OR '.join(conditions)})",
    )
    valid_df, invalid_df = split_by_condition(flagged_df, col("_valid"))
    invalid_df = invalid_df.withColumn(
        "violations", expr(f"array_compact(array({', '.join(violation_exprs)}))")
    )
    return RowSplit(
        valid_df.drop("_declared", "_valid"), invalid_df.drop("_declared", "_valid")
    )


def unseen_categories(
    df: DataFrame, baseline_df: DataFrame, features: Features, **aggregates: Column
) -> DataFrame:
    """Return ``category_counts`` for the categories that appear in ``df`` but not in ``baseline_df``."""
    baseline_counts = category_counts(baseline_df, features)
    return category_counts(df, features, **aggregates).join(
        baseline_counts, ["feature", "category"], "left_anti"
    )


def category_drift(
    df: DataFrame, baseline_df: DataFrame, features: Features, group_col: str
) -> DataFrame:
    """Compute ``n`` and the total variation ``distance`` from the baseline distribution, per group and feature.

    The distance equals the sum of the positive differences between the group's and the baseline's category
    proportions, so only the categories present in a group are needed. This avoids a cross join of groups and
    categories. The distance is null if the baseline is empty.
    """
    baseline_size = baseline_df.count()
    expected = category_counts(baseline_df, features).withColumnRenamed(
        "n", "n_baseline"
    )
    observed = materialize(category_counts(df, features, by=[group_col]))
    group_sizes = (
        observed.filter(col("feature") == features.categorical[0])
        .groupBy(group_col)
        .agg(F.sum("n").alias("n_group"))
    )
    proportion_diff = col("n") / col("n_group") - coalesce("n_baseline", lit(0)) / max(
        baseline_size, 1
    )
    distance = least(F.sum(greatest(proportion_diff, lit(0.0))), lit(1.0))
    return (
        lookup_join(observed, group_sizes, [group_col])
        .join(expected, ["feature", "category"], "left")
        .groupBy(group_col, "feature")
        .agg(
            F.sum("n").alias("n"),
            when(lit(baseline_size > 0), distance).alias("distance"),
        )
    )
