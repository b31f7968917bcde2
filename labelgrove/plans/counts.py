"""Aggregation of class count arrays, which are long and sparse when a target has hundreds of classes.

One aggregate per element is fastest for short arrays, but the query plan grows with the array length. Long arrays
are exploded into their non-zero entries (``slot`` and ``amount``), summed, and then reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from labelgrove.functions.sql import sum_sql

MAX_SHORT_ARRAY_LENGTH = 24


def array_sum_sql(array_col: str, length: int) -> str:
    """Return SQL that sums the elements of an array of known length."""
    if length > MAX_SHORT_ARRAY_LENGTH:
        return f"aggregate({array_col}, 0L, (total, amount) -> total + amount)"
    return sum_sql([f"get({array_col}, {index})" for index in range(length)])


def sum_arrays(array_col: str, length: int) -> Column:
    """Return an aggregate expression that sums short arrays element-wise."""
    return expr(
        "array("
        + ", ".join(f"sum({array_col}[{index}])" for index in range(length))
        + ")"
    )


def explode_counts(df: DataFrame, counts_sql: str) -> DataFrame:
    """Explode a count array into one row per non-zero element."""
    return df.selectExpr(
        "*", f"posexplode_outer({counts_sql}) AS (slot, amount)"
    ).filter("amount != 0")


def aggregate_counts(
    entries: DataFrame, keys: Sequence[str], length: int, output_col: str
) -> DataFrame:
    """Sum each key's exploded entries into a dense array of the given length."""
    return (
        entries.groupBy(*keys, "slot")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*keys)
        .agg(
            expr("map_from_entries(collect_list(struct(int(slot), amount))) AS amounts")
        )
        .selectExpr(
            *keys,
            f"transform(sequence(0, {length - 1}), slot -> coalesce(amounts[slot], 0L)) AS {output_col}",
        )
    )
