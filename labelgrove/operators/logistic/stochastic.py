"""Stochastic gradient descent, parallelised with iterative parameter mixing (McDonald, Hall, Mann 2010)."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from labelgrove.errors import NoTrainingRowsError
from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.arrays import list_array_to_matrix
from labelgrove.functions.sql import quote
from labelgrove.operators.logistic.descent import DEFAULT_SCHEDULE, Schedule, run_epochs
from labelgrove.operators.logistic.design import (
    BLOCK_SCHEMA,
    INTERCEPT,
    TERM_KEY,
    Design,
    block_to_record_batch,
    store_blocks,
)
from labelgrove.operators.logistic.stacks import BlockStack
from labelgrove.operators.patterns import Patterns

_BLOCKS_PER_STACK = 64
# With few reduce tasks, Spark writes shuffle rows directly; with more, each map task first buffers all its rows.
_TASKS_PER_CORE = 8


def fit_by_sgd(
    df: DataFrame,
    features: Features,
    id_column: str,
    schedules: Sequence[Schedule] = (DEFAULT_SCHEDULE,),
    start: DataFrame | None = None,
    batch_size: int = 16,
    block_size: int = 8192,
    seed: int = 12345,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Fit one model per schedule, all from the same initial weights, and return their weight table.

    A seeded hash of the unique id assigns rows to blocks of about ``block_size`` and orders them within each block, so
    the result is independent of row order and session settings. Each block updates its own copy of the weights every
    ``batch_size`` rows, and the copies are averaged after each epoch.

    Pass a single earlier model as ``start`` to warm-start. Terms missing from it are initialised randomly below
    ``1 / sqrt(terms)``; its terms that do not occur in ``df`` are carried over unchanged.

    If given, ``patterns`` must be built from exactly these rows. It provides the row count and terms, saving two scans.
    """
    n_blocks = math.ceil(
        (df.count() if patterns is None else patterns.totals.sum()) / block_size
    )
    if not n_blocks:
        raise NoTrainingRowsError
    shuffle_key_sql = f"xxhash64({seed}, {quote(id_column)}) AS turn"
    examples = features.pack(df).selectExpr(
        CATEGORICAL_COL, NUMERIC_COL, "double(label) AS label", shuffle_key_sql
    )
    design = Design.of(examples, features, patterns=patterns)

    uniform_sql = f"pmod(xxhash64({seed}, feature, category), {2**32}) / {2**32}"
    initial_weight = expr(
        f"IF(feature = '{INTERCEPT}', 0, {uniform_sql} / sqrt({design.width}))"
    )
    terms = design.terms.withColumn("start", initial_weight)
    if start is not None:
        joined = terms.join(start, list(TERM_KEY), "left")
        terms = joined.withColumn("start", coalesce("weight", "start")).select(
            terms.columns
        )

    def train_epoch(
        stack: BlockStack, weights: np.ndarray, learning_rates: np.ndarray
    ) -> np.ndarray:
        # Dividing by sqrt(batch_size) gives a batch update the same variance as a single-row update at the same rate.
        return np.column_stack(
            [
                stack.train(weights, learning_rates / math.sqrt(batch_size)),
                stack.holders,
            ]
        )

    stacks = _build_shuffled_stacks(design, n_blocks, batch_size)
    fitted = run_epochs(
        replace(design, terms=terms), stacks, schedules, 1, train_epoch, BlockStack
    )
    if start is None:
        return fitted
    model_ids = expr(f"explode(sequence(0L, {len(schedules) - 1}))")
    return fitted.unionByName(
        start.join(design.terms, list(TERM_KEY), "left_anti").withColumn(
            "model_id", model_ids
        )
    )


def _build_shuffled_stacks(design: Design, n_blocks: int, batch_size: int) -> DataFrame:
    def build_stack(table: pa.Table) -> pa.Table:
        shuffle_keys = table["turn"].to_numpy()
        sort_order = np.lexsort((shuffle_keys, shuffle_keys % n_blocks))
        blocks = np.split(
            sort_order, np.flatnonzero(np.diff(shuffle_keys[sort_order] % n_blocks)) + 1
        )
        labels = table["label"].to_numpy()
        stack = BlockStack.of(
            blocks,
            list_array_to_matrix(table["positions"]),
            list_array_to_matrix(table[NUMERIC_COL]),
            labels,
            batch_size,
        )
        return pa.table(block_to_record_batch(stack))

    n_stacks = math.ceil(n_blocks / _BLOCKS_PER_STACK)
    n_partitions = min(
        n_stacks,
        _TASKS_PER_CORE * design.rows.sparkSession.sparkContext.defaultParallelism,
    )
    position_type = (
        "smallint"
        if design.width <= 2**15
        else "int" if design.width <= 2**31 else "bigint"
    )
    with_stack_id = design.rows.selectExpr(
        f"CAST(positions AS array<{position_type}>) AS positions",
        *(NUMERIC_COL, "label", "turn"),
        f"int(pmod(turn, {n_blocks}) % {n_stacks}) AS stack",
    )
    return store_blocks(
        with_stack_id.repartitionById(n_partitions, "stack")
        .groupBy("stack")
        .applyInArrow(build_stack, BLOCK_SCHEMA)
    )
