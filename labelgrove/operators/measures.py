"""Summary statistics and quantile binning for numeric features. Null, NaN and infinite values count as missing."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from labelgrove.features import NUMERIC_COL, Features
from labelgrove.functions.numeric import is_finite
from labelgrove.functions.sql import array_sql, quote
from labelgrove.plans.lineage import local_table
from labelgrove.plans.ranks import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Accuracy of the quantile sketch, as a multiple of the number of bins.
_SKETCH_RESOLUTION = 10


def describe_measures(df: DataFrame, features: Features) -> DataFrame:
    """Compute counts, mean, sample standard deviation, range and exact interpolated quartiles per numeric feature.

    Values are ranked in parallel because Spark's exact ``percentile`` collects a column's distinct values in one task.
    """
    pairs = features.measure_pairs(df).withColumn(
        "value", when(is_finite("value"), col("value"))
    )
    stats = pairs.groupBy("feature_index").agg(
        count("value").alias("n"),
        count_if(isnull("value")).alias("n_missing"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    indexed_names = enumerate(features.numeric, start=len(features.categorical))
    return (
        local_table(df.sparkSession, indexed_names, "feature_index int, measure string")
        .join(stats, "feature_index", "left")
        .join(_exact_quartiles(pairs.dropna()), "feature_index", "left")
        .fillna(0, ["n", "n_missing"])
        .select(
            "measure",
            "n",
            "n_missing",
            "mean",
            "stddev",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def _exact_quartiles(pairs: DataFrame) -> DataFrame:
    value_counts = pairs.groupBy("feature_index", "value").agg(count("*").alias("n"))
    ranked = with_running_totals(
        value_counts, ["n"], order=["value"], by=["feature_index"]
    )

    def build_quantile_sql(quantile: float) -> str:
        rank = f"(total_n - 1) * {quantile}D"
        lower, upper = (
            f"min(IF(running_n > {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked.groupBy("feature_index").agg(
        *[expr(build_quantile_sql(q)).alias(name) for name, q in QUARTILES.items()]
    )


def estimate_percentiles(
    df: DataFrame,
    features: Features,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``n`` and an ``estimate`` per ``measure``, group and ``pct``, with rank error at most ``n / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        features.measure_pairs(df, *by)
        .filter(is_finite("value"))
        .groupBy("feature_index", *by)
        .agg(
            count("*").alias("n"),
            percentile_approx("value", quantiles, accuracy).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumns(
            {"measure": features.name_of(), "pct": lit(list(percentiles))[col("place")]}
        )
        .select("measure", *by, "pct", "n", "estimate")
    )


def quantile_edges(df: DataFrame, features: Features, n_bins: int) -> list[list[float]]:
    """Return up to ``n_bins + 1`` ascending equal-frequency bin edges per numeric feature, including min and max."""
    quantiles_sql = array_sql((edge / n_bins for edge in range(n_bins + 1)), "double")
    # Adding 0 normalises negative zero, which would otherwise sort before zero in a binary search.
    edges = expr(
        f"array_distinct(percentile_approx(value + 0, {quantiles_sql}, {_SKETCH_RESOLUTION * n_bins}))"
    )
    pairs = features.measure_pairs(df).filter(is_finite("value"))
    edges_by_feature = dict(pairs.groupBy("feature_index").agg(edges).collect())
    return [
        edges_by_feature.get(index, [])
        for index in range(len(features.categorical), len(features.names))
    ]


def snap_to_quantiles(df: DataFrame, features: Features, n_bins: int) -> DataFrame:
    """Pack the features, rounding each numeric value down to the nearest edge from ``quantile_edges``.

    A value is ``>=`` an edge if and only if its rounded value is, so counts at these thresholds remain exact.
    """
    packed, snapped_exprs = features.pack(df), []
    binned = packed
    for index, edges in enumerate(quantile_edges(df, features, n_bins)):
        value_column = f"_value_{index}"
        bin_column = f"_bin_{index}"
        bucketizer = Bucketizer(
            splits=[-math.inf, *(edges or [0.0]), math.inf],
            inputCol=value_column,
            outputCol=bin_column,
        )
        binned = bucketizer.transform(
            binned.selectExpr("*", f"{NUMERIC_COL}[{index}] + 0 AS {value_column}")
        )
        snapped_exprs.append(
            f"get({array_sql(edges, 'double')}, int({bin_column}) - 1)"
        )
    return binned.withColumn(
        NUMERIC_COL, expr(f"array({', '.join(snapped_exprs)})")
    ).selectExpr(*map(quote, packed.columns))


def all_finite(features: Features) -> Column:
    """Return a condition that is true when every numeric feature is non-null and finite."""
    conditions = [
        f"(abs(double({quote(name)})) < double('inf')) IS TRUE"
        for name in features.numeric
    ]
    return expr(" AND ".join(conditions) or "true")
