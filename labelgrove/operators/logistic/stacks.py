"""Vectorised SGD across many blocks, since a single mini-batch is too small to amortise NumPy's call overhead."""

from __future__ import annotations

import math
import pickle
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from labelgrove.operators.logistic.blocks import Block


class BlockStack(NamedTuple):
    """Blocks trained in lockstep, each in a *lane* with its own copy of the weights for its terms.

    The ``rows`` between consecutive ``bounds`` form one step: the next batch of every active lane, longest lane first.
    Partial batches are padded with rows that have no terms. ``holders`` is the number of lanes containing each term.
    Rare terms are copied only to those lanes: ``rare_copies`` maps each rare entry to its weight copy, and ``copied``
    maps each copy to its term.
    """

    rows: Block
    batch_size: int
    bounds: np.ndarray
    holders: np.ndarray
    rare_copies: np.ndarray
    copied: np.ndarray

    @classmethod
    def of(
        cls,
        blocks: list[np.ndarray],
        positions: np.ndarray,
        numeric_values: np.ndarray,
        labels: np.ndarray,
        batch_size: int,
    ) -> BlockStack:
        """Build a stack from blocks, each given as an ordered array of row indexes.

        A row's ``positions`` index its intercept, numeric and categorical terms.
        """
        blocks = sorted(blocks, key=len, reverse=True)
        lanes_per_step = sum(
            np.arange(0, len(blocks[0]), batch_size) < len(block) for block in blocks
        )
        bounds = np.append(0, lanes_per_step.cumsum()) * batch_size
        source_rows = np.full(bounds[-1], -1)
        lane_ids = np.zeros(bounds[-1], np.intp)
        rows_by_lane = []
        for lane, block in enumerate(blocks):
            steps, batch_offsets = np.divmod(np.arange(len(block)), batch_size)
            rows_by_lane.append(bounds[steps] + lane * batch_size + batch_offsets)
            source_rows[rows_by_lane[-1]], lane_ids[rows_by_lane[-1]] = block, lane

        is_valid = source_rows >= 0
        positions = positions.take(source_rows, axis=0)
        positions[~is_valid] = -1
        rows = Block.of(
            positions,
            numeric_values[source_rows],
            is_valid[:, None] * 1.0,
            (labels[source_rows] * is_valid)[:, None],
        )
        term_lane_keys, rare_copies = np.unique(
            rows.rare_terms * len(blocks) + lane_ids[rows.rare_rows],
            return_inverse=True,
        )
        copy_terms = term_lane_keys // len(blocks)
        lane_flags = np.stack(
            [
                np.bitwise_or.reduce(rows.flags.take(lane_rows, axis=0))
                for lane_rows in rows_by_lane
            ]
        )
        lanes_per_term = np.bincount(copy_terms, minlength=len(rows.positions))
        lanes_per_term[: rows.width] = np.unpackbits(
            lane_flags, axis=1, count=rows.width
        ).sum(axis=0)
        rows = rows._replace(
            rare_rows=_downcast_indexes(rows.rare_rows),
            rare_terms=_downcast_indexes(rows.rare_terms),
        )
        return cls(
            rows,
            batch_size,
            bounds,
            lanes_per_term,
            _downcast_indexes(rare_copies),
            _downcast_indexes(copy_terms),
        )

    @property
    def positions(self) -> np.ndarray:
        return self.rows.positions

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.rows.to_bytes(), *self[1:]))

    @classmethod
    def from_bytes(cls, data: bytes) -> BlockStack:
        rows, *layout = pickle.loads(data)
        return cls(Block.from_bytes(rows), *layout)

    def train(self, weights: np.ndarray, learning_rates: np.ndarray) -> np.ndarray:
        """Run one epoch in every lane, starting from ``weights`` (one column per model); return the summed deltas.

        For the common (dense) terms, each step takes two matrix products per lane, covering all models at once.
        """
        rows = self.rows
        n_models = len(learning_rates)
        max_step_rows = int(self.bounds[1])
        buffer = _aligned_zeros(max_step_rows, rows.flags.shape[1], 8)
        scores = _aligned_zeros(n_models, max_step_rows)
        batches = buffer.reshape(max_step_rows // self.batch_size, self.batch_size, -1)
        lane_scores = scores.reshape(n_models, len(batches), -1).swapaxes(0, 1)
        dense_weights, updates = (
            _aligned_zeros(len(batches), n_models, batches.shape[2]) for _ in range(2)
        )
        dense_weights[..., : rows.width], labels = (
            weights[: rows.width].T,
            rows.positive_shares[:, 0],
        )
        # NumPy's ``add.at`` fast path requires the built-in dtype instance, which unpickled arrays do not have.
        rare_weights = weights[self.copied].T.astype(np.float64, order="C")
        rare_values = rows.rare_values.astype(np.float64)
        score_offsets, copy_offsets = (
            np.arange(n_models)[:, None] * array.shape[1]
            for array in (scores, rare_weights)
        )
        with np.errstate(over="ignore"):
            for step, entries in zip(
                _bounds_to_slices(self.bounds),
                _bounds_to_slices(rows.rare_rows.searchsorted(self.bounds)),
                strict=True,
            ):
                n_rows = step.stop - step.start
                z, n_lanes, values = (
                    scores[:, :n_rows],
                    n_rows // self.batch_size,
                    rare_values[entries],
                )
                score_indexes = rows.rare_rows[entries].astype(np.intp) + (
                    score_offsets - step.start
                )
                copy_indexes = self.rare_copies[entries].astype(np.intp) + copy_offsets
                rows.dense(step, buffer[:n_rows])

                np.matmul(
                    dense_weights[:n_lanes],
                    batches[:n_lanes].mT,
                    out=lane_scores[:n_lanes],
                )
                np.add.at(
                    scores.ravel(),
                    score_indexes.ravel(),
                    (values * rare_weights.take(copy_indexes)).ravel(),
                )
                np.multiply(
                    learning_rates[:, None], labels[step] - 1 / (1 + np.exp(-z)), out=z
                )
                dense_weights[:n_lanes] += np.matmul(
                    lane_scores[:n_lanes], batches[:n_lanes], out=updates[:n_lanes]
                )
                np.add.at(
                    rare_weights.ravel(),
                    copy_indexes.ravel(),
                    (values * scores.take(score_indexes)).ravel(),
                )

        deltas = np.zeros_like(weights)
        deltas[: rows.width] = (
            dense_weights[..., : rows.width].mT - weights[: rows.width]
        ).sum(axis=0)
        np.add.at(deltas, self.copied, rare_weights.T - weights[self.copied])
        return deltas


def _bounds_to_slices(bounds: np.ndarray) -> list[slice]:
    return list(starmap(slice, pairwise(bounds.tolist())))


def _downcast_indexes(indexes: np.ndarray) -> np.ndarray:
    return indexes.astype(np.min_scalar_type(indexes.max(initial=0)))


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD loads do not span two cache lines."""
    buffer = np.zeros(math.prod(shape) + 8)
    return buffer[-buffer.ctypes.data % 64 // 8 :][: math.prod(shape)].reshape(shape)
