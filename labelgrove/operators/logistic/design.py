"""The design matrix shared by the logistic regression trainers, and utilities for packing it into blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, expr, lit, monotonically_increasing_id

from labelgrove.errors import InputError
from labelgrove.features import ALL_NUMERIC_FINITE, NUMERIC_COL, Features
from labelgrove.functions.arrays import to_list_array, list_array_to_matrix
from labelgrove.functions.sql import constant_array
from labelgrove.operators.encoding import fit_vocabulary, look_up_categories
from labelgrove.operators.logistic.blocks import Block
from labelgrove.operators.logistic.stacks import BlockStack
from labelgrove.operators.patterns import Patterns
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import BROADCAST_BYTES
from labelgrove.plans.lineage import local_table, materialize
from labelgrove.plans.workers import gc_freeze_imports

INTERCEPT = "intercept"
TERM_KEY = ("feature", "category")
WEIGHT_SCHEMA = "model_id bigint, feature string, category string, weight double"
ROW_COLUMNS = ("positions", NUMERIC_COL, "shares", "positive_shares")
BLOCK_SCHEMA = "positions array<bigint>, block binary"

# Storage formats for training rows.
AnyBlock = Block | BlockStack
# Takes a block and its terms' weights and returns updates. Both matrices have one row per term.
BlockUpdateFn = Callable[[AnyBlock, np.ndarray], np.ndarray]
# Indices into a flattened matrix, and the corresponding values.
_SparseEntries = tuple[np.ndarray, np.ndarray]

# Bounds on partition size. The minimum amortizes the task launch overhead incurred on every epoch.
_FEWEST_ROWS_PER_TASK = 8_000
_MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Design:
    """A design matrix. ``terms`` assigns each weight a ``position`` below ``width`` and an initial value, ``start``.

    ``rows`` holds each row's term ``positions`` and numeric features. For each sample it also holds the row's loss
    weight, ``shares``, and the portion of that weight with label 1, ``positive_shares``.
    """

    terms: DataFrame
    rows: DataFrame
    width: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Features,
        frozen: DataFrame | None = None,
        patterns: Patterns | None = None,
    ) -> Design:
        """Build a design matrix by indexing the terms of rows that already have loss weights. Model weights start at 0.

        If ``frozen`` (a single model's weight table) is given, only its terms are used, initialized to its weights. If
        the rows' ``patterns`` are given, the vocabulary is fitted on those instead.
        """
        rows = features.pack(rows)
        source_df = rows if patterns is None else patterns.table
        if INTERCEPT in features.names:
            raise InputError(f"a feature cannot be called {INTERCEPT}")
        require_finite_measures(source_df, features)

        base_names = (INTERCEPT, *features.numeric)
        base_terms = [(position, name, "") for position, name in enumerate(base_names)]
        vocabulary = fit_vocabulary(source_df, features).selectExpr(
            f"position + {len(base_names)} AS position", *TERM_KEY
        )
        terms = materialize(
            local_table(rows.sparkSession, base_terms, vocabulary.schema).union(
                vocabulary
            )
        )
        width = terms.count()
        if frozen is None:
            terms, trainable = terms.withColumn("start", lit(0.0)), range(
                len(base_names)
            )
        else:
            terms = materialize(
                terms.join(
                    frozen.selectExpr(*TERM_KEY, "weight AS start"), list(TERM_KEY)
                )
            )
            trainable = [
                term.position
                for term in terms.filter(col("position") < len(base_names)).collect()
            ]

        base_positions = constant_array(
            (index if index in trainable else None for index in range(len(base_names))),
            "bigint",
        )
        positions = concat(base_positions, "positions")
        indexed = look_up_categories(rows, features, terms, "position", "positions")
        return cls(terms, indexed.withColumn("positions", positions), width)

    @classmethod
    def of_patterns(cls, patterns: Patterns, frozen: DataFrame | None = None) -> Design:
        """Build a design matrix from patterns, weighted so that the loss is the mean over each sample's rows."""
        patterns.require_rows()
        sizes = list(enumerate(patterns.totals.sum(axis=1)))
        shares_sql = ", ".join(
            f"(sample_counts[{index}][0] + sample_counts[{index}][1]) / {size}"
            for index, size in sizes
        )
        positive_sql = ", ".join(
            f"sample_counts[{index}][1] / {size}" for index, size in sizes
        )
        rows = patterns.table.selectExpr(
            "*",
            f"array({shares_sql}) AS shares",
            f"array({positive_sql}) AS positive_shares",
        )
        return cls.of(rows, patterns.features, frozen)

    def blocks(self, max_rows: int) -> DataFrame:
        """Pack the rows into checkpointed blocks. ``max_rows``, an upper bound on the row count, sets the partition count."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(pack_block, filter(len, batches))

        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(parallelism, max_rows // _FEWEST_ROWS_PER_TASK),
            max_rows // _MOST_ROWS_PER_TASK + 1,
        )
        return store_blocks(
            self.rows.select(*ROW_COLUMNS)
            .coalesce(n_partitions)
            .mapInArrow(pack_batches, BLOCK_SCHEMA)
        )


def pack_block(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    return block_to_record_batch(
        Block.of(*(list_array_to_matrix(rows[name]) for name in ROW_COLUMNS))
    )


def block_to_record_batch(block: AnyBlock) -> pa.RecordBatch:
    return pa.record_batch(
        {"positions": [block.positions], "block": [block.to_bytes()]}
    )


def store_blocks(packed: DataFrame) -> DataFrame:
    """Checkpoint blocks so they are packed only once. Returns ``block_id``, its term ``positions`` and ``block``."""
    return materialize(packed.withColumn("block_id", monotonically_increasing_id()))


def require_finite_measures(packed: DataFrame, features: Features) -> None:
    if features.numeric and not packed.filter(f"NOT {ALL_NUMERIC_FINITE}").isEmpty():
        raise InputError(
            "a logistic model needs a finite value for every measure; set the other rows aside"
        )


def to_pickled_rdd(blocks: DataFrame) -> RDD:
    """Convert blocks to a Python-pickled RDD. Once it is cached, each epoch passes the bytes directly to the workers.

    A cached DataFrame copies and encodes each value on every read, which for a large block takes longer than the epoch.
    """
    return blocks.select("block").rdd.map(lambda row: Row(block=bytes(row.block)))


def change_adder(
    blocks: DataFrame,
    update_fn: BlockUpdateFn,
    n_cols: int,
    kind: type[AnyBlock] = Block,
    pickled_rdd: RDD | None = None,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sends the full weight matrix to the blocks and sums their updates, ``n_cols`` wide.

    Each call runs one Spark job, using an RDD because replanning a query would take as long as a small epoch. Each task
    returns only the non-zero entries of its partial sum, which is sparse when the weights span many groups. If the
    partial sums could be too large to collect, they are combined by ``treeReduce`` with a fan-in of four. Blocks are
    read from ``pickled_rdd`` if given.
    """
    block_rdd = blocks.select("block").rdd if pickled_rdd is None else pickled_rdd
    n_partitions = block_rdd.getNumPartitions()
    max_bytes = BROADCAST_BYTES.of(blocks.sparkSession)

    def aggregate_updates(weights: np.ndarray) -> np.ndarray:
        size = len(weights) * n_cols

        def sum_partition(rows: Iterator[Row]) -> Iterator[_SparseEntries]:
            gc_freeze_imports()
            total = np.zeros((len(weights), n_cols))
            for block in (kind.from_bytes(row.block) for row in rows):
                total[block.positions] += update_fn(block, weights[block.positions])
            yield _to_sparse(total.ravel())

        def merge(left: _SparseEntries, right: _SparseEntries) -> _SparseEntries:
            return _to_sparse(_sum_sparse([left, right], size))

        partials = block_rdd.mapPartitions(sum_partition)
        if 8 * size * n_partitions <= max_bytes:
            sums = partials.collect()
        else:
            sums = [
                partials.treeReduce(merge, depth=int(math.log(n_partitions, 4)) + 1)
            ]
        return _sum_sparse(sums, size).reshape(-1, n_cols)

    return aggregate_updates


def _to_sparse(values: np.ndarray) -> _SparseEntries:
    indices = np.flatnonzero(values)
    return indices.astype(np.min_scalar_type(len(values))), values[indices]


def _sum_sparse(partials: list[_SparseEntries], size: int) -> np.ndarray:
    total = np.zeros(size)
    for indices, values in partials:
        total[indices] += values
    return total


def compute_block_updates(
    blocks: DataFrame,
    weights: DataFrame,
    update_fn: BlockUpdateFn,
    kind: type[AnyBlock] = Block,
) -> DataFrame:
    """Join each block to the rows of ``weights`` (``position``, ``weights``) that it uses, and compute its updates.

    Returns one ``change`` per block and position. The full weight matrix is never collected or broadcast, so this
    scales to any number of weights.
    """
    block_terms = blocks.selectExpr(
        "block_id", "posexplode(positions) AS (term, position)"
    )
    ordered_weights = expr(
        "flatten(array_sort(collect_list(struct(term, weights))).weights) AS weights"
    )
    weights_by_block = (
        lookup_join(block_terms, weights, ["position"], "inner")
        .groupBy("block_id")
        .agg(ordered_weights)
    )

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_bytes, block_weights in zip(*batch.columns, strict=True):
                block = kind.from_bytes(block_bytes.as_py())
                updates = update_fn(
                    block,
                    block_weights.values.to_numpy().reshape(len(block.positions), -1),
                )
                yield pa.record_batch(
                    {"position": block.positions, "change": to_list_array(updates)}
                )

    joined = blocks.join(weights_by_block, "block_id", "left").select(
        "block", "weights"
    )
    return joined.mapInArrow(compute_updates, "position bigint, change array<double>")
