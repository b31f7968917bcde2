"""Fit a logistic model to convergence on weighted patterns, using vector-free L-BFGS (Chen, Wang, Zhou 2014).

The algorithm needs only linear combinations and dot products of a few dozen vectors, never their individual elements.
It therefore takes the same steps whether the vectors are stored in a local matrix or, above the size limit, in a
DataFrame with one row per weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from labelgrove.errors import NotConvergedError
from labelgrove.features import NUMERIC_COL
from labelgrove.functions.arrays import to_list_array, list_array_to_matrix
from labelgrove.operators.logistic.blocks import Block
from labelgrove.operators.logistic.design import (
    TERM_KEY,
    Design,
    compute_block_updates,
    change_adder,
)
from labelgrove.operators.patterns import Patterns
from labelgrove.plans.counts import sum_arrays
from labelgrove.plans.limits import BROADCAST_BYTES
from labelgrove.plans.lineage import cached, materialize, restage

# Number of recent (step, gradient delta) pairs used to approximate the curvature.
_LBFGS_HISTORY_SIZE = 30
# With correlated columns, the remaining loss reduction can be about 100 times what the squared gradient suggests.
_SQUARED_GRADIENT_TOLERANCE_FACTOR = 0.01


def fit_to_convergence(
    patterns: Patterns,
    penalty: float = 0.0,
    tolerance: float = 1e-6,
    max_iterations: int = 5000,
) -> DataFrame:
    """Minimise the mean log loss plus an L2 term: ``penalty`` times the squared weights, excluding the intercept.

    Returns a weight table on the original feature scale, where ``n`` is the number of rows each weight applies to.
    Raises ``NotConvergedError`` if the solver does not converge within ``max_iterations`` scans of the data.
    """
    design = Design.of_patterns(patterns)
    entries = design.rows.selectExpr(
        "sample_counts[0][0] + sample_counts[0][1] AS n",
        NUMERIC_COL,
        "posexplode_outer(positions) AS (place, position)",
    )
    ridge = f"IF(position = 0, 0, {2 * penalty}D)"
    mean_square = f"sum(n * coalesce(pow(get({NUMERIC_COL}, place - 1), 2), 1)) / {patterns.totals[0].sum()}"
    # Diagonal preconditioning: the solver stores each weight divided by its ``unit``, so the initial curvature is 1.
    scale = f"pow(greatest({mean_square} / 4 + {ridge}, 1e-300), -0.5)"
    term_stats = materialize(
        entries.groupBy("position").agg(
            *map(expr, ["sum(n) AS n", f"{ridge} AS ridge", f"{scale} AS unit"])
        )
    )
    fits_in_memory = 8 * design.width * 2 * _LBFGS_HISTORY_SIZE <= BROADCAST_BYTES.of(
        design.rows.sparkSession
    )
    with cached(design.blocks(patterns.size)) as blocks:
        vectors = (_LocalVectors if fits_in_memory else _DistributedVectors)(
            term_stats, blocks
        )
        _minimise_lbfgs(
            vectors, tolerance * _SQUARED_GRADIENT_TOLERANCE_FACTOR, max_iterations
        )
    fitted = design.terms.join(vectors.weights(), "position").join(
        term_stats, "position"
    )
    return fitted.selectExpr("0L AS model_id", *TERM_KEY, "n", "weight")


def _gradient_and_loss(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return one row per term in the block, containing its gradient and an equal fraction of the block's loss."""
    gradient, loss = block.gradient_and_loss(weights)
    return np.column_stack([gradient, np.full(len(weights), loss / len(weights))])


class _LocalVectors:
    def __init__(self, term_stats: DataFrame, blocks: DataFrame) -> None:
        local_stats = term_stats.toArrow().sort_by("position")
        self.spark = blocks.sparkSession
        self.unit = local_stats["unit"].to_numpy()
        self.ridge = local_stats["ridge"].to_numpy()
        self.evaluate = change_adder(blocks, _gradient_and_loss, 2)
        self.vectors = np.zeros((len(local_stats), 1))

    def move(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Replace the vectors with ``vectors @ coefficients`` and append the gradient evaluated at the first one.

        Returns the objective value at that point and the Gram matrix (pairwise dot products) of all the vectors.
        """
        combined = self.vectors @ coefficients
        weights = self.unit * combined[:, 0]
        gradient, losses = self.evaluate(weights[:, None]).T
        self.vectors = np.column_stack(
            [combined, self.unit * (gradient + self.ridge * weights)]
        )
        return (
            losses + self.ridge * weights**2 / 2
        ).sum(), self.vectors.T @ self.vectors

    def weights(self) -> DataFrame:
        weights = self.unit * self.vectors[:, 0]
        return self.spark.createDataFrame(
            pa.table({"position": np.arange(len(weights)), "weight": weights})
        )


class _DistributedVectors:
    def __init__(self, term_stats: DataFrame, blocks: DataFrame) -> None:
        self.blocks = blocks
        self.table = term_stats.selectExpr(
            "position", "unit", "ridge", "array(0D) AS entries"
        )

    def move(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Distributed equivalent of ``_LocalVectors.move``."""

        @arrow_udf("array<double>")
        def combine_vectors(entries: pa.Array) -> pa.Array:
            return to_list_array(list_array_to_matrix(entries) @ coefficients)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                entries = list_array_to_matrix(batch["entries"])
                batch_sums = np.append(
                    batch["loss"].to_numpy().sum(), entries.T @ entries
                )
                yield pa.record_batch(
                    {"cell": np.arange(len(batch_sums)), "amount": batch_sums}
                )

        static_columns = ("position", "unit", "ridge")
        combined = restage(
            self.table,
            self.table.select(
                *static_columns, combine_vectors("entries").alias("entries")
            ),
        )
        with_weights = combined.selectExpr("*", "unit * entries[0] AS weight")
        weights = with_weights.selectExpr("position", "array(weight) AS weights")
        updates = compute_block_updates(self.blocks, weights, _gradient_and_loss)
        update_sums = updates.groupBy("position").agg(
            sum_arrays("change", 2).alias("sums")
        )
        with_gradient = with_weights.join(update_sums, "position").selectExpr(
            *static_columns,
            "array_append(entries, unit * (sums[0] + ridge * weight)) AS entries",
            "sums[1] + ridge * weight * weight / 2 AS loss",
        )
        self.table = restage(combined, with_gradient)
        partial_sums = self.table.select("entries", "loss").mapInArrow(
            compute_partial_sums, "cell bigint, amount double"
        )
        loss, *dot_products = (
            total
            for _, total in sorted(partial_sums.groupBy("cell").sum("amount").collect())
        )
        return loss, np.reshape(dot_products, (coefficients.shape[1] + 1, -1))

    def weights(self) -> DataFrame:
        return self.table.selectExpr("position", "unit * entries[0] AS weight")


def _minimise_lbfgs(
    vectors: _LocalVectors | _DistributedVectors, tolerance: float, max_iterations: int
) -> None:
    """Update the first vector until the squared gradient norm is at most ``tolerance``.

    Points, steps and gradients are linear combinations of the stored vectors, so ``a @ gram @ b`` is a dot product.
    """
    loss, gram = vectors.move(np.ones((1, 1)))
    (point, gradient), history, step = np.eye(2), [], None
    for _ in range(max_iterations):
        if step is None:
            if gradient @ gram @ gradient <= tolerance:
                return
            step = _quasi_newton_step(gradient, history, gram)
        history_vectors = [vector for pair in history for vector in pair]
        new_loss, gram = vectors.move(
            np.column_stack([point + step, point, step, gradient, *history_vectors])
        )
        new_point, point, step, gradient, *history_vectors, new_gradient = np.eye(
            len(gram)
        )
        history = list(zip(history_vectors[::2], history_vectors[1::2], strict=True))
        if new_loss <= loss + 1e-4 * (step @ gram @ gradient):
            if step @ gram @ (new_gradient - gradient) > 0:
                history = [
                    *history[1 - _LBFGS_HISTORY_SIZE :],
                    (step, new_gradient - gradient),
                ]
            point = new_point
            gradient = new_gradient
            loss = new_loss
            step = None
        else:
            step = step / 4
    raise NotConvergedError(
        f"the loss was still falling after {max_iterations} iterations"
    )


def _quasi_newton_step(
    gradient: np.ndarray, history: list[tuple], gram: np.ndarray
) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion over (step, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ gram @ direction) / (step @ gram @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        direction = (
            direction
            * (step @ gram @ gradient_delta)
            / (gradient_delta @ gram @ gradient_delta)
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - (gradient_delta @ gram @ direction) / (step @ gram @ gradient_delta)
        )
    return direction
