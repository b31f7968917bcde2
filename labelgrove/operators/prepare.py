"""Row-level preprocessing: missing values, label encoding and two-way splits."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, when

from labelgrove.features import Features
from labelgrove.functions.numeric import at_least
from labelgrove.functions.sql import column, quote


def fill_missing(df: DataFrame, features: Features) -> DataFrame:
    """Fill null categorical values with the missing-value category. All rows and other values are preserved."""
    return df.fillna(features.missing, [quote(name) for name in features.categorical])


def positive_class(
    df: DataFrame, target: str, preferred: str | None = None
) -> str | None:
    """Return ``preferred`` if present, else the lexicographically greatest target, or None if no row has a target."""
    target_str = column(target).cast("string")
    return df.agg(
        coalesce(F.max(when(target_str == preferred, target_str)), F.max(target_str))
    ).first()[0]


def encode_target(df: DataFrame, target: str, positive: str | None) -> DataFrame:
    """Drop rows with a null target and add ``label``: 1 for an exact match with the positive class, otherwise 0."""
    target_str = column(target).cast("string")
    return df.filter(column(target).isNotNull()).withColumn(
        "label", target_str.eqNullSafe(positive).cast("int")
    )


def decode_labels(label_column: str, class_names: Mapping[int, str]) -> Column:
    """Map a label or prediction column to display names. Unmapped labels become null."""
    name_map = create_map(*[lit(item) for pair in class_names.items() for item in pair])
    return name_map[column(label_column)]


class RowSplit(NamedTuple):
    """The rows that pass and fail a condition. Each side is a separate filter, pushed down to the scan."""

    passing: DataFrame
    failing: DataFrame


def has_category(name: str, category: str) -> Column:
    """Return the condition ``name == category``, which is false for null."""
    return column(name).eqNullSafe(category)


def meets_threshold(name: str, threshold: float) -> Column:
    """Return the condition ``name >= threshold``, which is false for null and NaN."""
    return at_least(column(name), threshold)


def split_by_condition(df: DataFrame, condition: Column) -> RowSplit:
    """Split rows by a condition, which must never evaluate to null."""
    return RowSplit(df.filter(condition), df.filter(~condition))
