"""Numeric expressions that safely handle null, NaN, infinite and extreme values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, isnan, lit, log1p, try_divide


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity. Never returns null."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def at_least(value: Column, threshold: Column | float) -> Column:
    """Return ``value >= threshold``, or false if the value is null or NaN (Spark orders NaN above every number)."""
    return value.isNotNull() & (value >= threshold) & ~isnan(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(z: Column) -> Column:
    return 1 / (1 + exp(-z))


def softplus(z: Column) -> Column:
    """Compute ``ln(1 + e^z)`` without overflow."""
    return greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
