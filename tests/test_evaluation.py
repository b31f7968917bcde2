import math
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from labelgrove.operators import evaluation
from labelgrove.operators.patterns import with_label_counts
from tests.helpers import as_tuples, assert_same_rows

COUNTS_SCHEMA = "model_id bigint, counts array<bigint>"


def test_metrics_use_positive_class_and_are_zero_when_undefined(table):
    scored = table(
        [(1, [1, 3], 1), (1, [4, 2], 0), (2, [5, 0], 0)],
        f"{COUNTS_SCHEMA}, prediction int",
    )
    counts = evaluation.confusion_counts(
        scored, ["model_id"], groups=table([(1,), (3,)], "model_id bigint")
    )
    assert_same_rows(
        evaluation.with_metrics(counts),
        [
            (1, 3, 1, 2, 4, 10, 0.7, 0.75, 0.6, 2 / 3),
            (2, 0, 0, 0, 5, 5, 1.0, 0, 0, 0),
            (3, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    assert evaluation.confusion_matrix(counts, ["model_id"]).count() == 12


@pytest.mark.parametrize(
    ("tree_f1", "verdict"), [(0.50005, "tie"), (0.501, "tree"), (0.499, "logistic")]
)
def test_compare_f1_reports_tie_within_tolerance(table, tree_f1, verdict):
    metrics = table([("tree", tree_f1), ("logistic", 0.5)], "model string, f1 double")
    assert evaluation.compare_f1(metrics).first().verdict == verdict


def test_threshold_sweep_uses_strict_inequality(table):
    thresholds = [percent / 100 for percent in range(101)]
    probabilities = thresholds + [
        math.nextafter(value, toward) for value in thresholds for toward in (0, 1)
    ]
    scored = table(
        [(1, [0, 1], value) for value in probabilities],
        f"{COUNTS_SCHEMA}, probability double",
    )
    sweep = evaluation.threshold_sweep(scored, scored.select("model_id").distinct())
    expected = [
        (percent, sum(value > percent / 100 for value in probabilities))
        for percent in range(1, 100)
    ]
    assert_same_rows(sweep.select("threshold_pct", "tp"), expected)


def test_auc_matches_mllib(spark, either_size):
    df = spark.range(500).selectExpr(
        "1L AS model_id", "double(id % 37) AS z", "int(id % 37 + id % 23 > 30) AS label"
    )
    quality = evaluation.probability_quality(
        with_label_counts(df), df.select("model_id").distinct()
    )
    expected = BinaryClassificationEvaluator(rawPredictionCol="z", numBins=0).evaluate(
        df
    )
    assert quality.first().auc == pytest.approx(expected)


def test_threshold_for_recall_does_not_split_tied_scores(table):
    validation = [
        (1, [0, 7], 3.0),
        (1, [9, 0], 2.5),
        (1, [0, 2], 2.0),
        (1, [0, 1], -1.0),
        (2, [5, 0], 1.0),
    ]
    test = [(1, [1, 3], 2.0), (1, [4, 1], 1.9)]
    rows = [(*row, "validation") for row in validation] + [
        (*row, "test") for row in test
    ]
    result = evaluation.threshold_for_recall(
        table(rows, f"{COUNTS_SCHEMA}, z double, split string"), Fraction(8, 10)
    )
    assert as_tuples(result.drop("threshold")) == [(1, 2.0, 0.9, 1, 0.75, 0.75)]
