"""Deterministic stratified splits and folds.

Rows are ordered pseudo-randomly by a hash of the seed and their id, so assignment is independent of input order and
partitioning. Ids must be unique and non-null. Stratification is on the ``label`` column.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring, try_divide, when

from labelgrove.errors import InputError
from labelgrove.functions.sql import column, quote
from labelgrove.plans.codegen import with_barrier_column
from labelgrove.plans.limits import GROUP_ROWS, collect_at_most
from labelgrove.plans.lineage import local_table, shuffle_partitions
from labelgrove.plans.ranks import with_row_number

SPLITS = ("train", "validation", "test")
DEFAULT_SEED = 42
HELD_OUT_SHARE = Fraction(15, 100)

_DIGEST_DIGITS = 32
_DIGITS_PER_SCAN = 3
_MAX_STRATA = 256


def _with_digest(df: DataFrame, id_column: str, seed: int) -> DataFrame:
    """Add ``_digest``, the hexadecimal MD5 of ``seed:id``, used as a pseudo-random sort key."""
    return with_barrier_column(
        df, "_digest", f"md5(concat('{seed}:', string({quote(id_column)})))"
    )


def apportion(label_counts: Mapping[object, int], fraction: Fraction) -> dict:
    """Allocate ``fraction`` of all rows, rounded up, across labels by largest remainder. Ties go to the lower label."""
    total = sum(label_counts.values())
    target_size = math.ceil(total * fraction)
    exact_quotas = {
        label: Fraction(target_size * size, total or 1)
        for label, size in label_counts.items()
    }
    quotas = {label: math.floor(value) for label, value in exact_quotas.items()}
    by_remainder = sorted(
        label_counts, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: target_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_column: str,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = HELD_OUT_SHARE,
    val_fraction: Fraction = HELD_OUT_SHARE,
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, preserving class proportions.

    Within each label, the first rows in hash order go to test and the next to validation. The full dataset is never
    sorted or shuffled: a few counting scans over id and label find the last row of each split, and every row is
    assigned by comparing its key with those boundaries.
    """
    if not (
        0 <= test_fraction and 0 <= val_fraction and test_fraction + val_fraction < 1
    ):
        raise ValueError("the test and validation shares must leave rows to train on")
    hashed_df = _with_digest(df, id_column, seed)
    keys_df = hashed_df.selectExpr(
        "label", "_digest AS digest", f"{quote(id_column)} AS id"
    )

    buckets = _bucket_sizes(keys_df, _DIGITS_PER_SCAN)
    sizes = {
        label: sum(size for _, size in prefix_counts)
        for label, prefix_counts in buckets.items()
    }
    test_sizes = apportion(sizes, test_fraction)
    val_sizes = apportion(
        {label: sizes[label] - test_sizes[label] for label in sizes},
        val_fraction / (1 - test_fraction),
    )
    boundaries = [(label, "test", test_sizes[label]) for label in sizes]
    boundaries += [
        (label, "validation", test_sizes[label] + val_sizes[label]) for label in sizes
    ]
    boundaries = [boundary for boundary in boundaries if boundary[2] > 0]

    boundary_rows = _select_rows_at_ranks(
        keys_df,
        buckets,
        [_Place(label, "", rank, sizes[label]) for label, _, rank in boundaries],
    )
    id_type = keys_df.schema["id"].dataType
    upper_bounds = dict.fromkeys(("test", "validation"), lit(None))
    for (label, split, _), row in zip(boundaries, boundary_rows, strict=True):
        boundary_key = struct(
            lit(row.digest).alias("digest"), lit(row.id).cast(id_type).alias("id")
        )
        upper_bounds[split] = when(col("label") == label, boundary_key).otherwise(
            upper_bounds[split]
        )
    row_key = struct(col("_digest").alias("digest"), column(id_column).alias("id"))
    split = (
        when(row_key <= upper_bounds["test"], "test")
        .when(row_key <= upper_bounds["validation"], "validation")
        .otherwise("train")
    )
    return hashed_df.withColumn("split", split).drop("_digest")


class _Place(NamedTuple):
    """A row's position: its 1-based ``rank`` among the ``size`` rows of a label whose digest starts with ``prefix``."""

    label: object
    prefix: str
    rank: int
    size: int

    def narrowed(self, buckets: Mapping[object, list[tuple[str, int]]]) -> "_Place":
        rank = self.rank
        for prefix, size in buckets[self.label]:
            if prefix.startswith(self.prefix):
                if rank <= size:
                    return _Place(self.label, prefix, rank, size)
                rank -= size
        raise InputError("the table changed while it was being split")

    def holds(self) -> Column:
        return (col("label") == self.label) & col("digest").startswith(self.prefix)


def _bucket_sizes(
    keys_df: DataFrame, prefix_length: int
) -> dict[object, list[tuple[str, int]]]:
    bucket_counts = keys_df.groupBy(
        "label", substring("digest", 1, prefix_length)
    ).count()
    max_buckets = 2 * _MAX_STRATA * 16**_DIGITS_PER_SCAN
    buckets = defaultdict(list)
    for label, prefix, size in collect_at_most(
        bucket_counts, max_buckets, "digest buckets: too many labels to stratify by"
    ):
        if label is None or prefix is None:
            raise InputError("every row needs an id and a label to be split")
        buckets[label].append((prefix, size))
    return {label: sorted(bucket_counts) for label, bucket_counts in buckets.items()}


def _select_rows_at_ranks(
    keys_df: DataFrame, buckets: Mapping, positions: list[_Place]
) -> list[Row]:
    """Find rows by radix selection: extend the digest prefixes until few rows match, then sort only those rows."""
    if not positions:
        return []
    prefix_length = _DIGITS_PER_SCAN
    while True:
        positions = [position.narrowed(buckets) for position in positions]
        candidates = keys_df.filter(
            reduce(or_, [position.holds() for position in positions])
        )
        if sum(position.size for position in positions) <= max(
            GROUP_ROWS.of(keys_df.sparkSession), len(positions)
        ):
            break
        if prefix_length >= _DIGEST_DIGITS:
            raise InputError("ids must be unique for an exact split")
        prefix_length += _DIGITS_PER_SCAN
        buckets = _bucket_sizes(candidates, prefix_length)

    rows_by_bucket = defaultdict(list)
    for row in sorted(candidates.collect()):
        rows_by_bucket[row.label, row.digest[:prefix_length]].append(row)
    return [
        rows_by_bucket[position.label, position.prefix][position.rank - 1]
        for position in positions
    ]


def hash_split(
    df: DataFrame,
    id_column: str,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = HELD_OUT_SHARE,
    val_fraction: Fraction = HELD_OUT_SHARE,
) -> DataFrame:
    """Add ``split`` by hashing each id. Sizes are approximate; assignments are stable as rows are added or removed."""
    test_bound, val_bound = (
        f"{int(fraction * 16**_DIGEST_DIGITS):032x}"
        for fraction in (test_fraction, test_fraction + val_fraction)
    )
    digest = col("_digest")
    split = (
        when(digest < test_bound, "test")
        .when(digest < val_bound, "validation")
        .otherwise("train")
    )
    return _with_digest(df, id_column, seed).withColumn("split", split).drop("_digest")


def stratified_folds(
    df: DataFrame, id_column: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin to rows ordered by label and then by hash. Requires one shuffle."""
    prefix_length = math.ceil(math.log(16 * shuffle_partitions(df.sparkSession), 16))
    numbered_df = with_row_number(
        _with_digest(df, id_column, seed),
        "_turn",
        order=["_digest", quote(id_column)],
        bucket=struct("label", substring("_digest", 1, prefix_length).alias("prefix")),
    )
    return numbered_df.withColumn(
        "fold", ((col("_turn") - 1) % folds).cast("int")
    ).drop("_digest", "_turn")


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the named split."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose from {', '.join(SPLITS)}")
    return df.filter(col("split") == split).drop("split")


def split_sizes(df: DataFrame) -> DataFrame:
    """Return ``n``, ``n_positive`` and ``positive_share`` for all three splits, including empty ones."""
    zero_counts = local_table(
        df.sparkSession,
        [(split, 0, 0) for split in SPLITS],
        "split string, n int, label int",
    )
    return (
        df.select("split", lit(1).alias("n"), "label")
        .unionByName(zero_counts)
        .groupBy("split")
        .agg(F.sum("n").alias("n"), F.sum("label").alias("n_positive"))
        .withColumn("positive_share", try_divide("n_positive", "n"))
    )
