"""Impurity measures.

An impurity is any function from ``ClassCounts`` to a numeric Column. A custom function can be passed wherever
``entropy`` or ``gini`` is accepted.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log2

ColumnOrArray = Column | np.ndarray


class ClassCounts(NamedTuple):
    """Row counts per class, as doubles. Individual counts can be zero, but ``total`` is never zero."""

    counts: Sequence[ColumnOrArray]
    total: ColumnOrArray

    @property
    def shares(self) -> list[ColumnOrArray]:
        return [count / self.total for count in self.counts]


Impurity = Callable[[ClassCounts], ColumnOrArray]


def arithmetic(impurity: Impurity) -> Impurity:
    """Mark an impurity as NumPy-compatible: it uses only arithmetic operators, ``balanced_sum`` and ``safe_log2``.

    Small subtrees can then be built inside executor tasks, which saves one Spark query per subtree level.
    """
    impurity.is_arithmetic = True
    return impurity


def is_arithmetic(impurity: Impurity) -> bool:
    return getattr(impurity, "is_arithmetic", False)


def balanced_sum(terms: Iterable[ColumnOrArray]) -> ColumnOrArray:
    """Sum the terms pairwise so that the expression tree stays shallow even with many classes."""
    terms = list(terms)
    mid = len(terms) // 2
    return balanced_sum(terms[:mid]) + balanced_sum(terms[mid:]) if mid else terms[0]


def safe_log2(value: ColumnOrArray) -> ColumnOrArray:
    """Return the base-2 logarithm, treating log2(0) as 0."""
    if isinstance(value, np.ndarray):
        return np.log2(np.where(value > 0, value, 1))
    return coalesce(log2(value), lit(0.0))


@arithmetic
def entropy(classes: ClassCounts) -> ColumnOrArray:
    """Compute Shannon entropy in bits."""
    return -balanced_sum(p * safe_log2(p) for p in classes.shares)


@arithmetic
def gini(classes: ClassCounts) -> ColumnOrArray:
    """Compute Gini impurity: the probability that two rows sampled with replacement have different classes."""
    return balanced_sum(p * (1 - p) for p in classes.shares)


CRITERIA: dict[str, Impurity] = {"entropy": entropy, "gini": gini}
