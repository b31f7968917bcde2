"""Incremental merges of batches into stored tables. Each merge reads the previous version, so it is idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from labelgrove.plans.joins import lookup_join
from labelgrove.sources.versioned import SnapshotTable


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each remaining column."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


def max_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and take the maximum of each remaining column."""
    return rows.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in rows.columns if name not in keys]
    )


def greatest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order`` values. Nulls sort lowest.

    Partial aggregation reduces hot keys before the shuffle.
    """
    other_cols = [name for name in rows.columns if name != key and name not in order]
    greatest = rows.groupBy(key).agg(
        F.max(struct(*order, *other_cols)).alias("_greatest")
    )
    return greatest.select(key, "_greatest.*").select(rows.columns)


def merge_sums(
    table: SnapshotTable, batch: DataFrame, keys: Sequence[str], version: int
) -> None:
    """Upsert a batch, adding its non-key columns to the stored totals and inserting new keys."""
    table.commit(
        sum_per_key(table.read(as_of=version - 1).unionByName(batch), keys), version
    )


def filter_by_batch_keys(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in the batch. The key range is pushed down to the scan to allow file skipping."""
    batch_keys = batch.select(key).distinct()
    min_key, max_key = batch_keys.agg(F.min(key), F.max(key)).first()
    return lookup_join(
        rows.filter(col(key).between(min_key, max_key) | isnull(key)),
        batch_keys,
        [key],
        "left_semi",
    )
