"""Gradient descent with a constant learning rate and a fixed number of epochs, using one Spark job per epoch.

All samples and learning rates share each scan of the data, and shorter schedules are snapshots of longer ones. Weights
within the broadcast limit are broadcast; otherwise they stay in a DataFrame that is joined to the data.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from labelgrove.functions.arrays import to_list_array
from labelgrove.operators.logistic.blocks import Block
from labelgrove.operators.logistic.design import (
    TERM_KEY,
    AnyBlock,
    BlockUpdateFn,
    Design,
    compute_block_updates,
    change_adder,
    to_pickled_rdd,
)
from labelgrove.operators.logistic.stacks import BlockStack
from labelgrove.operators.patterns import Patterns
from labelgrove.plans.counts import sum_arrays
from labelgrove.plans.limits import BROADCAST_BYTES
from labelgrove.plans.lineage import cached, materialize, restage, stage

# Takes a block, its terms' weights (one column per model) and each model's learning rate, and returns weight updates.
# An extra last column counts the replicas of each weight to average the updates over; 0 means they are summed instead.
EpochFn = Callable[[AnyBlock, np.ndarray, np.ndarray], np.ndarray]


class Schedule(NamedTuple):
    rate: float
    passes: int


DEFAULT_SCHEDULE = Schedule(0.1, 101)


def fit_by_gradient_descent(
    patterns: Patterns, schedules: Sequence[Schedule] = (DEFAULT_SCHEDULE,)
) -> DataFrame:
    """Fit one unregularized model per sample and schedule by full-batch gradient descent and return the weight table.

    Weights are initialized to zero.
    """
    return run_gradient_descent(
        Design.of_patterns(patterns), schedules, len(patterns.samples), patterns.size
    )


def resume_gradient_descent(
    patterns: Patterns, model: DataFrame, schedule: Schedule
) -> DataFrame:
    """Continue training one model with a frozen vocabulary. Adds ``old_weight``; empty input leaves weights unchanged."""
    model = model.withColumn("old_weight", col("weight"))
    if not patterns.totals.any():
        return model
    fitted = run_gradient_descent(
        Design.of_patterns(patterns, frozen=model), [schedule], 1, patterns.size
    )
    joined = model.join(
        fitted.selectExpr(*TERM_KEY, "weight AS _fitted"), list(TERM_KEY), "left"
    )
    return joined.withColumn("weight", coalesce("_fitted", "weight")).select(
        model.columns
    )


def run_gradient_descent(
    design: Design, schedules: Sequence[Schedule], samples: int, size: int
) -> DataFrame:
    """Run full-batch gradient descent for every schedule and sample on a design matrix of at most ``size`` rows."""

    def gradient_step(
        block: Block, weights: np.ndarray, learning_rates: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [-learning_rates * block.gradient(weights), np.zeros(len(weights))]
        )

    return run_epochs(design, design.blocks(size), schedules, samples, gradient_step)


def run_epochs(
    design: Design,
    blocks: DataFrame,
    schedules: Sequence[Schedule],
    samples: int,
    epoch_fn: EpochFn,
    kind: type[AnyBlock] = Block,
) -> DataFrame:
    """Run the training loop, applying the sum or mean of the per-block updates to each weight after every epoch."""
    if any(schedule.passes < 1 for schedule in schedules):
        raise ValueError("a schedule needs at least one pass")
    learning_rates = sorted({schedule.rate for schedule in schedules})
    stops = {schedule.passes for schedule in schedules}
    rate_by_model = np.tile(learning_rates, samples)

    def compute_update(block: AnyBlock, weights: np.ndarray) -> np.ndarray:
        return epoch_fn(block, weights, rate_by_model)

    if 8 * design.width * len(rate_by_model) <= BROADCAST_BYTES.of(blocks.sparkSession):
        snapshots = _run_epochs_with_broadcast(
            design, blocks, len(rate_by_model), compute_update, stops, kind
        )
    else:
        with cached(blocks):
            snapshots = _run_epochs_with_joins(
                design, blocks, len(rate_by_model), compute_update, stops, kind
            )

    def get_models_at_epoch(epoch: int) -> DataFrame:
        stack_args = [
            f"{sample * len(schedules) + index}L, weights[{sample * len(learning_rates) + learning_rates.index(schedule.rate)}]"
            for sample in range(samples)
            for index, schedule in enumerate(schedules)
            if schedule.passes == epoch
        ]
        return snapshots[epoch].selectExpr(
            "position",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model_id, weight)",
        )

    weights = reduce(DataFrame.union, map(get_models_at_epoch, stops))
    term_cols = design.terms.drop("position", "start").columns
    return materialize(
        design.terms.join(weights, "position").select("model_id", *term_cols, "weight")
    )


def _run_epochs_with_broadcast(
    design: Design,
    blocks: DataFrame,
    n_models: int,
    change: BlockUpdateFn,
    stops: set[int],
    kind: type[AnyBlock],
) -> dict[int, DataFrame]:
    weights = np.zeros((design.width, n_models))
    initial_weights = (
        design.terms.filter("start != 0").select("position", "start").toArrow()
    )
    weights[initial_weights["position"].to_numpy()] = initial_weights[
        "start"
    ].to_numpy()[:, None]

    pickled_rdd = to_pickled_rdd(blocks) if kind is BlockStack else None
    with cached(blocks if pickled_rdd is None else pickled_rdd):
        aggregate_updates = change_adder(
            blocks, change, n_models + 1, kind, pickled_rdd
        )
        snapshots = {}
        for epoch in range(1, max(stops) + 1):
            sums = aggregate_updates(weights)
            weights = weights + sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            if epoch in stops:
                table = pa.table(
                    {
                        "position": np.arange(design.width),
                        "weights": to_list_array(weights),
                    }
                )
                snapshots[epoch] = blocks.sparkSession.createDataFrame(table)
    return snapshots


def _run_epochs_with_joins(
    design: Design,
    blocks: DataFrame,
    n_models: int,
    change: BlockUpdateFn,
    stops: set[int],
    kind: type[AnyBlock],
) -> dict[int, DataFrame]:
    weights = design.terms.selectExpr(
        "position", f"array_repeat(start, {n_models}) AS weights"
    )
    update_sql = f"transform(weights, (weight, model) -> weight + coalesce(sums[model] / greatest(sums[{n_models}], 1), 0))"
    snapshots = {}
    for epoch in range(1, max(stops) + 1):
        updates = compute_block_updates(blocks, weights, change, kind)
        sums = updates.groupBy("position").agg(
            sum_arrays("change", n_models + 1).alias("sums")
        )
        next_weights = weights.join(sums, "position", "left").selectExpr(
            "position", f"{update_sql} AS weights"
        )
        weights = (
            stage(next_weights)
            if epoch - 1 in stops
            else restage(weights, next_weights)
        )
        if epoch in stops:
            snapshots[epoch] = weights
    return snapshots
