"""Column expressions and joins shared by the corpus operators. All of them run entirely in the JVM."""

import string
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    transform,
    translate,
)

from labelgrove.functions.sql import column
from labelgrove.plans.joins import unique_column_name, lookup_join
from labelgrove.plans.limits import fits_broadcast
from labelgrove.plans.lineage import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Catalyst would otherwise inline it into lambdas."""
    return transform(array(value), func)[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from one or more rows of literals."""
    records = [
        struct(
            *[lit(value).alias(name) for name, value in zip(names, row, strict=True)]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``range``. Staged because the boundaries are sampled."""
    return stage(
        df.repartitionByRange(*map(expr, order)).withColumn(
            "range", spark_partition_id()
        )
    )


def with_lookup_columns(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` and set the columns that ``derive`` computes from the matched entry.

    ``keys`` maps each join key of ``lookup_df`` to an expression over ``df``. The entry is a struct of the non-key
    lookup columns, or null if there is no match. Lookup column names never collide with those of ``df``.
    """
    entry_col = unique_column_name(df, "_entry")
    values = struct(*[name for name in lookup_df.columns if name not in keys]).alias(
        entry_col
    )
    return (
        _join_on_temp_keys(df, keys, lookup_df, [values], how)
        .withColumns(derive(col(entry_col)))
        .drop(entry_col)
    )


def semi_join(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` with a match in ``lookup_df``. See ``with_lookup_columns`` for ``keys``."""
    return _join_on_temp_keys(df, keys, lookup_df.select(*keys), [], "left_semi")


def anti_join(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``lookup_df``. See ``with_lookup_columns`` for ``keys``."""
    return _join_on_temp_keys(df, keys, lookup_df.select(*keys), [], "left_anti")


def _join_on_temp_keys(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    values: Sequence[Column],
    how: str,
) -> DataFrame:
    temp_names = {key: unique_column_name(df, f"_key_{key}") for key in keys}
    left = df.withColumns({temp_names[key]: value for key, value in keys.items()})
    right = lookup_df.select(
        *[col(key).alias(name) for key, name in temp_names.items()], *values
    )
    return lookup_join(
        left, right, list(temp_names.values()), how, fits_broadcast(lookup_df)
    ).drop(*temp_names.values())
