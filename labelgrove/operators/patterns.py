"""Patterns: the distinct combinations of feature values.

Categorical data contains many duplicates, and both model types depend only on a row's features and class. Rows are
therefore aggregated into patterns once, before the shuffle, and reused for training and evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    pmod,
    xxhash64,
)

from labelgrove.errors import NoTrainingRowsError
from labelgrove.features import (
    CATEGORICAL_COL,
    ALL_NUMERIC_FINITE,
    NUMERIC_COL,
    Features,
)
from labelgrove.functions.sql import array_sql, column, quote
from labelgrove.plans.codegen import with_barrier_column
from labelgrove.plans.counts import (
    MAX_SHORT_ARRAY_LENGTH,
    explode_counts,
    aggregate_counts,
)
from labelgrove.plans.lineage import materialize, stage

BINARY = (0, 1)
# SQL that flattens a pattern's per-sample class counts into one array and appends a 1 to count the pattern itself.
FLAT_COUNTS = "array_append(flatten(sample_counts), 1L)"

# 2**14 HyperLogLog registers give the distinct count a relative standard error of 0.8%.
_SKETCH_LG_K = 14
_BUCKETS_PER_FREQUENT_PATTERN = 64


@dataclass(frozen=True, eq=False)
class Patterns:
    """Patterns with their class counts in one or more *samples*, such as splits, folds or regions.

    ``table`` holds the two feature arrays and ``sample_counts``, indexed by sample and then class. ``totals`` is
    the sum of ``sample_counts`` over all patterns, and ``size`` is an upper bound on the number of patterns.
    """

    table: DataFrame
    features: Features
    classes: tuple
    class_type: str
    samples: tuple
    totals: np.ndarray
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Features,
        label_column: str = "label",
        classes: Sequence = BINARY,
        sample_column: str | None = None,
        samples: Sequence = (None,),
        binned: bool = False,
    ) -> Patterns:
        """Aggregate rows into patterns and stage the result. ``classes`` must be ascending and include every label.

        Rows with numeric features are rarely duplicates, so unless those features are ``binned``, each row becomes
        its own pattern, which avoids a shuffle.
        """
        if not classes:
            raise NoTrainingRowsError
        sample_sql = (
            _value_index_sql(df, sample_column, samples) if sample_column else "0"
        )
        slot_sql = f"{sample_sql} * {len(classes)} + {_value_index_sql(df, label_column, classes)} AS slot"
        entries = features.pack(df).selectExpr(
            CATEGORICAL_COL, NUMERIC_COL, slot_sql, "1 AS amount"
        )
        n_slots = len(samples) * len(classes)
        if features.numeric and not binned:
            counts = entries.selectExpr(
                "*",
                f"transform(sequence(0, {n_slots - 1}), i -> bigint(i <=> slot)) AS counts",
            )
        elif n_slots <= MAX_SHORT_ARRAY_LENGTH:
            slot_counts_sql = ", ".join(
                f"count_if(slot = {index})" for index in range(n_slots)
            )
            counts = entries.groupBy(CATEGORICAL_COL, NUMERIC_COL).agg(
                expr(f"array({slot_counts_sql}) AS counts")
            )
        else:
            counts = aggregate_counts(
                entries.dropna(subset="slot"),
                [CATEGORICAL_COL, NUMERIC_COL],
                n_slots,
                "counts",
            )
        slices_sql = ", ".join(
            f"slice(counts, {offset + 1}, {len(classes)})"
            for offset in range(0, n_slots, len(classes))
        )
        table = stage(
            counts.selectExpr(
                CATEGORICAL_COL, NUMERIC_COL, f"array({slices_sql}) AS sample_counts"
            )
        )
        totals, size = _class_totals_and_row_count(table, len(samples), len(classes))
        return cls(
            table,
            features,
            tuple(classes),
            dict(df.dtypes)[label_column],
            tuple(samples),
            totals,
            size,
        )

    def with_finite_measures(self) -> Patterns:
        """Drop patterns with a missing or infinite numeric feature, which a logistic model cannot use."""
        if not self.features.numeric:
            return self
        table = self.table.filter(ALL_NUMERIC_FINITE)
        totals, size = _class_totals_and_row_count(table, *self.totals.shape)
        return replace(self, table=table, totals=totals, size=size)

    def only(self, *samples: object) -> Patterns:
        """Select the given samples and the patterns that occur in them."""
        sample_indexes = [self.samples.index(sample) for sample in samples]
        return self._resampled(
            samples,
            [f"sample_counts[{index}]" for index in sample_indexes],
            self.totals[sample_indexes],
        )

    def leaving_out(self, *samples: object) -> Patterns:
        """Return the complement of each given sample (the rows of all other samples) under the same name."""
        sample_indexes = [self.samples.index(sample) for sample in samples]
        total_exprs = [
            f"aggregate(sample_counts, 0L, (total, counts) -> total + counts[{index}])"
            for index in range(len(self.classes))
        ]
        with_totals = replace(
            self,
            table=with_barrier_column(
                self.table, "overall", f"array({', '.join(total_exprs)})"
            ),
        )
        complement_exprs = [
            f"zip_with(overall, sample_counts[{index}], (whole, own) -> whole - own)"
            for index in sample_indexes
        ]
        complement = with_totals._resampled(
            samples,
            complement_exprs,
            self.totals.sum(axis=0) - self.totals[sample_indexes],
        )
        return replace(complement, table=stage(complement.table.drop("overall")))

    def _resampled(
        self, samples: tuple, counts_sql: list[str], totals: np.ndarray
    ) -> Patterns:
        table = self.table.withColumn(
            "sample_counts", expr(f"array({', '.join(counts_sql)})")
        )
        return replace(
            self,
            table=table.filter("array_max(flatten(sample_counts)) > 0"),
            samples=samples,
            totals=totals,
        )

    def require_rows(self) -> None:
        """Raise ``NoTrainingRowsError`` if any sample is empty."""
        if not self.totals.sum(axis=1).all():
            raise NoTrainingRowsError

    def per_model(self, n_candidates: int = 1) -> DataFrame:
        """Return one row per model and pattern in that model's sample, with ``model_id`` and the class ``counts``.

        Each sample has ``n_candidates`` models, and ``model_id`` is ``sample index * n_candidates + candidate index``.
        This matches the model ids assigned during training.
        """
        by_sample = self.table.selectExpr(
            CATEGORICAL_COL,
            NUMERIC_COL,
            "posexplode_outer(sample_counts) AS (sample, counts)",
        )
        model_ids_sql = ", ".join(
            f"bigint(sample * {n_candidates} + {index})"
            for index in range(n_candidates)
        )
        return by_sample.filter("array_max(counts) > 0").selectExpr(
            f"explode_outer(array({model_ids_sql})) AS model_id",
            CATEGORICAL_COL,
            NUMERIC_COL,
            "counts",
        )


def _class_totals_and_row_count(
    table: DataFrame, n_samples: int, n_classes: int
) -> tuple[np.ndarray, int]:
    slot_totals = dict(
        explode_counts(table, FLAT_COUNTS).groupBy("slot").sum("amount").collect()
    )
    *totals, n_rows = (
        slot_totals.get(index, 0) for index in range(n_samples * n_classes + 1)
    )
    return np.reshape(totals, (n_samples, n_classes)), n_rows


def _value_index_sql(df: DataFrame, name: str, values: Sequence) -> str:
    """Build SQL for the index of a column's value in ``values`` (which may include None), or null if not found."""
    values_sql = array_sql(values, df.schema[name].dataType.simpleString())
    null_index = values.index(None) if None in values else "NULL"
    return f"IF({quote(name)} IS NULL, {null_index}, nullif(array_position({values_sql}, {quote(name)}), 0) - 1)"


def with_label_counts(df: DataFrame) -> DataFrame:
    """One-hot encode the 0/1 ``label`` as class ``counts``, treating each row as a single-row pattern."""
    return df.withColumn("counts", expr("array(bigint(1 - label), bigint(label))"))


def replicate_per_model(df: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """Replicate rows per model unless they have a ``model_id``, and add ``_slot``, the id's index in ``model_ids``."""
    model_ids_sql = array_sql(model_ids, "bigint")
    if "model_id" in df.columns:
        return df.selectExpr(
            "*", f"int(array_position({model_ids_sql}, bigint(model_id))) - 1 AS _slot"
        ).filter("_slot >= 0")
    return df.selectExpr("*", f"posexplode({model_ids_sql}) AS (_slot, model_id)")


def conflicting_patterns(
    df: DataFrame, features: Features, id_column: str
) -> DataFrame:
    """Find categorical patterns with both labels; ``n_unavoidable`` is the fewest errors any model can make on each."""
    pattern_counts = (
        features.pack(df)
        .groupBy(CATEGORICAL_COL)
        .agg(
            F.min(column(id_column)).alias("first_id"),
            count("*").alias("n"),
            F.sum("label").alias("n_positive"),
        )
        .selectExpr(
            "first_id",
            CATEGORICAL_COL,
            "n",
            "n_positive",
            "least(n_positive, n - n_positive) AS n_unavoidable",
        )
    )
    return features.unpack(pattern_counts.filter("n_unavoidable > 0"))


def estimate_distinct_patterns(
    df: DataFrame, features: Features, by: Sequence[str]
) -> DataFrame:
    """Count rows and estimate distinct categorical patterns per group. Only fixed-size sketches are shuffled."""
    return (
        features.pack(df)
        .select(*by, xxhash64(CATEGORICAL_COL).alias("_hash"))
        .groupBy(*by)
        .agg(
            count("*").alias("n"), hll_sketch_agg("_hash", _SKETCH_LG_K).alias("sketch")
        )
        .selectExpr(
            *by, "n", "greatest(1, least(n, hll_sketch_estimate(sketch))) AS n_patterns"
        )
    )


def frequent_patterns(
    df: DataFrame, features: Features, min_support: float
) -> DataFrame:
    """Return the categorical patterns covering at least a ``min_support`` fraction of rows, with their counts ``n``.

    Two scans avoid shuffling the long tail. The first counts rows in a fixed number of hash buckets. A frequent pattern
    must fall in a frequent bucket, of which there are at most ``1 / min_support``, so the second scan counts patterns
    only in those buckets.
    """
    n_buckets = int(_BUCKETS_PER_FREQUENT_PATTERN / min_support)
    hashed = features.pack(df).select(
        CATEGORICAL_COL, pmod(xxhash64(CATEGORICAL_COL), lit(n_buckets)).alias("bucket")
    )
    bucket_counts = materialize(hashed.groupBy("bucket").agg(count("*").alias("n")))
    total = bucket_counts.agg(F.sum("n")).first()[0] or 1
    is_frequent = col("n") / total >= min_support
    candidates = hashed.join(
        broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    return features.unpack(
        candidates.groupBy(CATEGORICAL_COL)
        .agg(count("*").alias("n"))
        .filter(is_frequent)
    )
