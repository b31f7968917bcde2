"""NumPy kernels that each task runs on its local block of rows."""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np

# A term is stored as a dense column if it occurs in more than 1/N of a block's rows.
_DENSE_MAX_ROWS_PER_NONZERO = 64
# Process rows in slices of about this many elements so that each slice fits in the CPU cache.
_CELLS_PER_SLICE = 2**17
# Lookup table from each byte value to its eight bits, as floats.
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


class Block(NamedTuple):
    """A block of design matrix rows. ``positions`` maps local terms to model terms, the ``width`` dense ones first.

    Dense terms are bit-packed in ``flags``, one bit per row. The numeric ones, starting at ``first_measure``, also
    store their values in ``measures``. Rare terms are stored in sparse coordinate (COO) format.
    """

    positions: np.ndarray
    width: int
    flags: np.ndarray
    first_measure: int
    measures: np.ndarray
    rare_rows: np.ndarray
    rare_terms: np.ndarray
    rare_values: np.ndarray
    shares: np.ndarray
    positive_shares: np.ndarray

    @classmethod
    def of(
        cls,
        positions: np.ndarray,
        measures: np.ndarray,
        shares: np.ndarray,
        positive_shares: np.ndarray,
    ) -> Block:
        """Build a block from each row's term ``positions``: intercept, numeric, then categorical; -1 means absent."""
        dense_positions = []
        flags = []
        dense_values = [np.empty((0, len(positions)))]
        sparse_entries = []
        for col_index, column in enumerate(map(np.ascontiguousarray, positions.T)):
            unique_positions, counts = np.unique(
                column[column >= 0], return_counts=True
            )
            first_bit = sum(map(len, dense_positions))
            dense_positions.append(
                unique_positions[counts * _DENSE_MAX_ROWS_PER_NONZERO > len(column)]
            )
            masks = column == dense_positions[-1][:, None]
            for bit, mask in enumerate(masks.view(np.uint8), start=first_bit):
                if bit % 8 == 0:
                    flags.append(np.zeros_like(mask))
                flags[-1] |= mask * (128 >> bit % 8)
            rows = np.flatnonzero((column >= 0) & ~masks.any(axis=0))
            if 1 <= col_index <= measures.shape[1]:
                dense_values.append(masks * measures[:, col_index - 1])
                sparse_entries.append(
                    (rows, column[rows], measures[rows, col_index - 1])
                )
            else:
                sparse_entries.append((rows, column[rows], np.ones(len(rows))))

        rows, sparse_positions, values = map(
            np.concatenate, zip(*sparse_entries, strict=True)
        )
        row_order = np.argsort(rows, kind="stable")
        width = sum(map(len, dense_positions))
        unique_positions, terms = np.unique(
            sparse_positions[row_order], return_inverse=True
        )
        return cls(
            positions=np.concatenate(
                [*dense_positions, unique_positions], dtype=np.int64
            ),
            width=width,
            flags=np.array(flags, np.uint8)
            .reshape(len(flags), len(positions))
            .T.copy(),
            first_measure=len(dense_positions[0]),
            measures=np.concatenate(dense_values).T.copy(),
            rare_rows=rows[row_order],
            rare_terms=width + terms,
            rare_values=values[row_order],
            shares=shares,
            positive_shares=positive_shares,
        )

    def to_bytes(self) -> bytes:
        """Serialize the block, dictionary-encoding the fields that tend to have low cardinality."""
        encoded = {
            name: _dictionary_encode(getattr(self, name))
            for name in ("rare_values", "shares", "positive_shares")
        }
        return pickle.dumps(tuple(self._replace(**encoded)))

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        return cls(
            *(
                np.take(*field) if isinstance(field, tuple) else field
                for field in pickle.loads(data)
            )
        )

    def dense(self, rows: slice, out: np.ndarray | None = None) -> np.ndarray:
        """Unpack the dense terms of a slice of rows into a float matrix, writing into ``out`` if given."""
        flags = self.flags[rows]
        dense = _BYTE_TO_BITS.take(flags, axis=0, out=out, mode="clip").reshape(
            len(flags), 8 * flags.shape[1]
        )
        dense[:, self.first_measure : self.first_measure + self.measures.shape[1]] = (
            self.measures[rows]
        )
        return dense[:, : self.width]

    def to_residuals(self, z: np.ndarray, rows: slice) -> None:
        """Convert the rows' logits, in place, to weighted residuals: ``shares * sigmoid(z) - positive_shares``."""
        residual = z.reshape(len(z), self.shares.shape[1], -1)
        with np.errstate(over="ignore"):
            np.exp(np.negative(residual, out=residual), out=residual)
        residual += 1
        np.divide(self.shares[rows, :, None], residual, out=residual)
        residual -= self.positive_shares[rows, :, None]

    def add_gradient(
        self, out: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Accumulate the log-loss gradient of rows ``start:stop`` into ``out``.

        ``out`` and ``weights`` have one row per term and one column per model, with columns grouped by sample. Returns
        the rows' logits under the first model.
        """
        dense = self.dense(slice(start, stop))
        sparse = slice(*self.rare_rows.searchsorted((start, stop)))
        rows = self.rare_rows[sparse] - start
        terms = self.rare_terms[sparse]
        values = self.rare_values[sparse, None]

        z = dense @ weights[: self.width]
        if len(rows):
            np.add.at(z, rows, values * weights[terms])
        logits = z[:, 0].copy()
        self.to_residuals(z, slice(start, stop))

        out[: self.width] += dense.T @ z
        if len(rows):
            np.add.at(out, terms, values * z[rows])
        return logits

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-loss gradient over the whole block, with the same shape as ``weights``."""
        return self._gradient_and_scores(weights)[0]

    def gradient_and_loss(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the gradient and this block's contribution to the first sample's log loss under the first model."""
        gradient, z = self._gradient_and_scores(weights)
        shares = self.shares[:, 0]
        positive_shares = self.positive_shares[:, 0]
        linear_loss = positive_shares @ np.maximum(-z, 0) + (
            shares - positive_shares
        ) @ np.maximum(z, 0)
        return gradient, linear_loss + shares @ np.log1p(np.exp(-np.abs(z)))

    def _gradient_and_scores(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gradient = np.zeros_like(weights)
        step = max(256, _CELLS_PER_SLICE // max(weights.shape[1], self.width))
        logits = [
            self.add_gradient(gradient, weights, start, start + step)
            for start in range(0, len(self.flags), step)
        ]
        return gradient, np.concatenate(logits)


def _dictionary_encode(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray] | np.ndarray:
    """Encode an array as its distinct values and uint8 codes, or return it as is if it has over 256 distinct values."""
    distinct = np.unique(values)
    return (
        (distinct, distinct.searchsorted(values).astype(np.uint8))
        if len(distinct) <= 256
        else values
    )
