"""A many-to-one join that keeps partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
)

from labelgrove.functions.sql import quote
from labelgrove.plans.limits import INLINE_ROWS, fits_broadcast
from labelgrove.plans.lineage import materialize

# A stream's hot keys cannot be counted in advance, so every key is salted across this many buckets.
_STREAM_SALT_BUCKETS = 16


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on identically named keys, using null-safe equality (as ``groupBy`` does) if ``match_nulls`` is set."""
    aliases = {
        key: unique_column_name(left, f"_right_key_{index}")
        for index, key in enumerate(keys)
    }
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quote(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    known_small: bool = False,
    match_nulls: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key; ``how`` is a left, inner, semi or anti join.

    The lookup table is broadcast if it fits; ``known_small`` skips the size check. Otherwise only its entries for
    hot keys are broadcast and the remaining rows are shuffled, so that no shuffled key holds more than
    ``1 / INLINE_ROWS`` of the rows. ``lookup_df`` is read more than once, so materialize it if it is expensive.
    """
    if known_small or fits_broadcast(lookup_df):
        return join_on(df, broadcast(lookup_df), keys, how, match_nulls)
    if df.isStreaming:
        salt_col = unique_column_name(df, "_salt")
        salted = df.withColumn(
            salt_col, pmod(F.hash(to_json(struct("*"))), lit(_STREAM_SALT_BUCKETS))
        )
        replicated = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
        )
        return join_on(salted, replicated, [*keys, salt_col], how, match_nulls).drop(
            salt_col
        )

    key_counts = (
        df.groupBy(*map(quote, keys))
        .agg(count("*").alias("_rows"))
        .orderBy(desc("_rows"))
    )
    hot_keys = _broadcast_if_small(
        materialize(key_counts.limit(INLINE_ROWS.of(df.sparkSession)).drop("_rows"))
    )
    hot_entries = _broadcast_if_small(
        materialize(join_on(lookup_df, hot_keys, keys, "left_semi"))
    )
    hot_joined = join_on(
        join_on(df, hot_keys, keys, "left_semi"), hot_entries, keys, how, match_nulls
    )
    cold_joined = join_on(
        join_on(df, hot_keys, keys, "left_anti"), lookup_df, keys, how, match_nulls
    )
    return hot_joined.unionByName(cold_joined)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df
