"""Classification metrics for the positive class, computed from the ``tp``, ``fp``, ``fn`` and ``tn`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from labelgrove.functions.numeric import safe_divide

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Numerator and denominator of each metric.
_METRIC_FORMULAS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = tuple(_METRIC_FORMULAS)

# F1 scores that differ by less than this are treated as a tie.
TIE_TOLERANCE = 1e-4


def metric(name: str) -> Column:
    """Compute the named metric from ``METRICS``, returning 0 if its denominator is zero."""
    numerator, denominator = _METRIC_FORMULAS[name]
    return safe_divide(expr(numerator), expr(denominator))


def verdict(tree_f1: Column, logistic_f1: Column) -> Column:
    """Return the model type with the higher F1, or ``'tie'``."""
    best_model = when(tree_f1 > logistic_f1, "tree").otherwise("logistic")
    return when(F.abs(tree_f1 - logistic_f1) < TIE_TOLERANCE, "tie").otherwise(
        best_model
    )
