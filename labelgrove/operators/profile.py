"""Profiling of categorical features and the target. All features are counted in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, lit, when

from labelgrove.features import Features
from labelgrove.functions.sql import column, constant_array, quote
from labelgrove.plans.ranks import with_row_number, with_running_totals


def category_counts(
    df: DataFrame, features: Features, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute ``n`` and any extra aggregates per group, ``feature`` and ``category``. Supports streaming input."""
    agg_exprs = [
        aggregate.alias(name)
        for name, aggregate in {"n": count("*"), **aggregates}.items()
    ]
    packed = features.pack(df).drop("feature_index", "category")
    counts = (
        features.category_pairs(packed, "*")
        .groupBy(*by, "feature_index", "category")
        .agg(*agg_exprs)
    )
    return counts.withColumn("feature_index", features.name_of()).withColumnRenamed(
        "feature_index", "feature"
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` to category counts, by descending frequency within each feature."""
    return with_row_number(counts, "rank", order=["-n", "category"], by=["feature"])


def summarize_categories(counts: DataFrame, features: Features) -> DataFrame:
    """Summarize category counts per feature: ``n``, ``n_missing``, ``n_unique``, ``top`` category and its ``freq``."""
    return counts.groupBy("feature").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("category") == features.missing, col("n")).otherwise(0)).alias(
            "n_missing"
        ),
        count("*").alias("n_unique"),
        expr("min(struct(-n, category)).category").alias("top"),
        F.max("n").alias("freq"),
    )


def null_counts(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's 1-based ``position`` and null count ``n_null``."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quote(name)})" for name in features.names
    )
    counts = df.selectExpr(f"array({null_counts_sql}) AS nulls").selectExpr(
        "posexplode(nulls) AS (feature_index, n_null)"
    )
    return counts.select(
        features.name_of().alias("feature"),
        expr("feature_index + 1 AS position"),
        "n_null",
    )


def dataset_shape(df: DataFrame, features: Features) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_features`` and the ordered, comma-separated ``feature_names``."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(features.names)).alias("n_features"),
        array_join(constant_array(features.names, "string"), ",").alias(
            "feature_names"
        ),
    )


def distinct_targets(df: DataFrame, target: str) -> DataFrame:
    """Return each distinct non-null ``target`` as a string, with its count ``n`` and 1-based ``sort_position``."""
    targets = df.select(column(target).cast("string").alias("target")).dropna()
    return with_row_number(
        targets.groupBy("target").agg(count("*").alias("n")),
        "sort_position",
        order=["target"],
    )


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Return ``distinct_targets`` with ``pct`` (rounded half-even to two decimals) and ``rank`` by frequency."""
    counts = distinct_targets(df, target).withColumn("one", lit(1))
    return with_running_totals(counts, ["n", "one"], order=["-n", "target"]).selectExpr(
        "target",
        "n",
        "bround(100D * n / total_n, 2) AS pct",
        "running_one AS rank",
        "sort_position",
    )


def label_impurity(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_classes``, ``entropy`` and ``gini`` per group, using sums over any number of classes."""
    class_counts = (
        df.filter(column(target).isNotNull())
        .groupBy(*by, column(target))
        .agg(count("*").alias("_rows"))
    )
    entropy = "log2(sum(_rows)) - sum(_rows * log2(_rows)) / sum(_rows)"
    gini = "1 - sum(pow(_rows, 2)) / pow(sum(_rows), 2)"
    return class_counts.groupBy(*by).agg(
        expr("coalesce(sum(_rows), 0) AS n"),
        expr("count(*) AS n_classes"),
        expr(f"IF(count(*) > 1, greatest({entropy}, 0D), 0D) AS entropy"),
        expr(f"IF(count(*) > 1, greatest({gini}, 0D), 0D) AS gini"),
    )
