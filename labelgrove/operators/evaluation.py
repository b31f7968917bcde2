"""Evaluation of binary predictions.

Scored rows carry per-class ``counts``, negatives first, so individual rows and aggregated patterns are handled alike.
Where an operator takes ``groups``, a table of expected keys, every key appears in the output even if it has no rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, try_divide

from labelgrove.functions.metrics import CONFUSION_CELLS, METRICS, metric, verdict
from labelgrove.functions.numeric import sigmoid, softplus
from labelgrove.plans.ranks import with_running_totals


def _with_empty_groups(df: DataFrame, groups: DataFrame | None) -> DataFrame:
    return df if groups is None else df.unionByName(groups, allowMissingColumns=True)


def confusion_counts(
    scored: DataFrame, by: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group from ``counts`` and ``prediction``, which must not be null."""
    prediction = coalesce(
        "prediction",
        raise_error("a row has no prediction; set it aside before evaluating"),
    )
    return (
        _with_empty_groups(
            scored.select(*by, "counts", prediction.alias("prediction")), groups
        )
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(counts[1] * prediction), 0) AS tp"),
            expr("coalesce(sum(counts[0] * prediction), 0) AS fp"),
            expr("coalesce(sum(counts[1] * (1 - prediction)), 0) AS fn"),
            expr("coalesce(sum(counts[0] * (1 - prediction)), 0) AS tn"),
        )
    )


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy``, ``precision``, ``recall`` and ``f1`` to confusion counts."""
    return confusion.withColumns(
        {"n": expr(" + ".join(CONFUSION_CELLS))}
        | {name: metric(name) for name in METRICS}
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with ``actual``, ``predicted`` and ``n``."""
    return confusion.selectExpr(
        *by,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)",
    )


def compare_f1(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``tree_f1``, ``logistic_f1`` and the ``verdict`` per group, from metrics with a ``model`` column."""
    f1_cols = [
        expr(f"max(IF(model = '{model}', f1, NULL)) AS {model}_f1")
        for model in ("tree", "logistic")
    ]
    return (
        metrics.groupBy(*by)
        .agg(*f1_cols)
        .withColumn("verdict", verdict(col("tree_f1"), col("logistic_f1")))
    )


def threshold_sweep(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per ``model_id`` and ``threshold_pct`` from 1 to 99.

    Each row is bucketed once, at the highest threshold its probability exceeds. Cumulative sums over the buckets then
    give the counts at every threshold.
    """
    # Floating-point rounding can push the product across an integer, so compare against the adjacent thresholds directly.
    approx_pct = "int(floor(probability * 100))"
    bucket_sql = f"{approx_pct} - 1 + int(probability > {approx_pct} / 100) + int(probability > ({approx_pct} + 1) / 100)"
    threshold_grid = models.selectExpr(
        "model_id", "explode(sequence(1, 99)) AS threshold_pct"
    )
    bucket_counts = (
        _with_empty_groups(
            scored.selectExpr("model_id", f"{bucket_sql} AS threshold_pct", "counts"),
            threshold_grid,
        )
        .groupBy("model_id", "threshold_pct")
        .agg(expr("sum(counts[0]) AS negatives"), expr("sum(counts[1]) AS positives"))
    )
    window = Window.partitionBy("model_id").orderBy("threshold_pct")
    at_or_above = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = window.rowsBetween(Window.unboundedPreceding, -1)
    confusion = bucket_counts.select(
        "model_id",
        "threshold_pct",
        F.sum("positives").over(at_or_above).alias("tp"),
        F.sum("negatives").over(at_or_above).alias("fp"),
        F.sum("positives").over(below).alias("fn"),
        F.sum("negatives").over(below).alias("tn"),
    )
    return with_metrics(
        confusion.filter("threshold_pct BETWEEN 1 AND 99").fillna(
            0, list(CONFUSION_CELLS)
        )
    )


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute ``n``, ``mean_probability`` and the observed ``positive_share`` per ``model_id`` and probability ``bin``."""
    return (
        scored.selectExpr("*", "counts[0] + counts[1] AS _rows")
        .groupBy(
            "model_id",
            expr(f"int(least(floor(probability * {bins}), {bins - 1})) AS bin"),
        )
        .agg(
            expr("sum(_rows) AS n"),
            expr("sum(_rows * probability) / sum(_rows) AS mean_probability"),
            expr("sum(counts[1]) / sum(_rows) AS positive_share"),
        )
    )


def probability_quality(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Compute ``n``, ``log_loss``, ``brier`` and exact ``auc`` per ``model_id``. AUC is rank-based, not pairwise."""
    by_score = scored.groupBy("model_id", "z").agg(
        expr("sum(counts[0]) AS negatives"), expr("sum(counts[1]) AS positives")
    )
    ranked = with_running_totals(by_score, ["negatives"], order=["z"], by=["model_id"])
    z = col("z")
    negatives = col("negatives")
    positives = col("positives")
    n = coalesce(F.sum(negatives + positives), lit(0))
    u_statistic = F.sum(positives * (col("running_negatives") - negatives / 2))
    return (
        _with_empty_groups(ranked, models)
        .groupBy("model_id")
        .agg(
            n.alias("n"),
            try_divide(
                F.sum(positives * softplus(-z) + negatives * softplus(z)), n
            ).alias("log_loss"),
            try_divide(
                F.sum(positives * sigmoid(-z) ** 2 + negatives * sigmoid(z) ** 2), n
            ).alias("brier"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def threshold_for_recall(scored: DataFrame, target_recall: Fraction) -> DataFrame:
    """Find the highest ``cut_z`` per ``model_id`` that meets the target recall on the validation ``split``.

    Rows at or above the threshold are predicted positive. The ``test_`` columns report metrics on the test split.
    """
    count_specs = {"caught": ("validation", 1), "tp": ("test", 1), "fp": ("test", 0)}
    sums = [
        f"sum(IF(split = '{split}', counts[{label}], 0)) AS {name}"
        for name, (split, label) in count_specs.items()
    ]
    by_score = scored.groupBy("model_id", "z").agg(*map(expr, sums))
    candidates = with_running_totals(
        by_score, list(count_specs), order=["-z"], by=["model_id"]
    ).filter(
        f"caught > 0 AND running_caught * {target_recall.denominator} >= total_caught * {target_recall.numerator}"
    )
    highest_threshold = expr(
        "max(struct(z, running_caught / total_caught AS validation_recall,"
        " running_tp AS tp, running_fp AS fp, total_tp - running_tp AS fn)) AS cut"
    )
    return (
        candidates.groupBy("model_id")
        .agg(highest_threshold)
        .select("model_id", "cut.*")
        .select(
            "model_id",
            col("z").alias("cut_z"),
            sigmoid(col("z")).alias("threshold"),
            "validation_recall",
            col("fn").alias("test_fn"),
            metric("precision").alias("test_precision"),
            metric("recall").alias("test_recall"),
        )
    )
